-- The first tracking row of each folio.
SELECT folio, case_id, doc_type, replace(ledger_ref, '-', '') AS ledger_ref, tracking_status,
       source_file, source_row
FROM tracking_rows
QUALIFY row_number() OVER (PARTITION BY folio ORDER BY source_file, source_row) = 1
