-- The first posting of each reference.
-- uses: typed_postings
SELECT ledger_ref, posted_at, clearing_entry, created_by, ledger_carrier, posting_type, amount,
       source_file, source_row
FROM typed_postings
WHERE ledger_ref IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ledger_ref ORDER BY source_file, source_row) = 1
