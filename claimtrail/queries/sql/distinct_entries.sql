-- The first export of each ledger entry, and all rows without an entry number.
-- uses: typed_postings
SELECT *
FROM typed_postings
QUALIFY entry_id IS NULL OR row_number() OVER (PARTITION BY entry_id ORDER BY source_file, source_row) = 1
