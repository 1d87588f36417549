-- Later tracking rows that contradict their folio's first.
WITH tidy AS (
    SELECT source_file, source_row, folio, case_id, replace(ledger_ref, '-', '') AS ledger_ref,
           regexp_replace(doc_type, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS doc_type,
           regexp_replace(tracking_status, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS tracking_status,
           row_number() OVER (PARTITION BY folio ORDER BY source_file, source_row) AS place
    FROM tracking_rows)
SELECT t.source_file, t.source_row, t.folio, f.source_file AS first_file, f.source_row AS first_row,
       concat_ws(',',
           CASE WHEN t.case_id IS DISTINCT FROM f.case_id THEN 'case_id' END,
           CASE WHEN t.doc_type IS DISTINCT FROM f.doc_type THEN 'doc_type' END,
           CASE WHEN t.ledger_ref IS DISTINCT FROM f.ledger_ref THEN 'ledger_ref' END,
           CASE WHEN t.tracking_status IS DISTINCT FROM f.tracking_status THEN 'tracking_status' END) AS differing
FROM tidy t JOIN tidy f ON f.folio = t.folio AND f.place = 1
WHERE differing <> ''
