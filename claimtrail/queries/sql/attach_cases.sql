-- Folio rows, tidied and paired with the versions of their case.
-- uses: reconcile_folios, case_totals
WITH stripped AS (
    SELECT * REPLACE (
        regexp_replace(doc_type, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS doc_type,
        regexp_replace(tracking_status, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS tracking_status)
    FROM reconcile_folios)
SELECT f.* REPLACE (
           CASE WHEN doc_type = 'NOTA CREDITO' THEN 'NC'
                WHEN doc_type IN ('REXO', 'RECIBO DE EXONERACIÓN') THEN 'RECIBO DE EXONERACION'
                ELSE doc_type END AS doc_type),
       strftime(reserved_at, '%b') AS claim_month, strftime(posted_at, '%b-%y') AS ledger_month,
       c.* EXCLUDE (case_id)
FROM stripped f LEFT JOIN case_totals c ON f.case_id = c.case_id
