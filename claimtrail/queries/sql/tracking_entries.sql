-- Each folio's first row at each cut.
-- uses: tracking_cuts
SELECT * REPLACE (replace(ledger_ref, '-', '') AS ledger_ref)
FROM tracking_history JOIN tracking_cuts USING (cut)
WHERE folio IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cut, folio ORDER BY source_file, source_row) = 1
