-- Tracking entries without outer white space in type and status.
-- uses: tracking_entries
SELECT * REPLACE (
    regexp_replace(doc_type, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS doc_type,
    regexp_replace(tracking_status, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS tracking_status)
FROM tracking_entries
