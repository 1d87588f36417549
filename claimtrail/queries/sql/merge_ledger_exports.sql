-- The last export of every ledger entry.
-- uses: typed_postings
SELECT entry_id, ledger_ref, posted_at, amount, clearing_status, clearing_entry, source_file,
       min(source_file) OVER (PARTITION BY entry_id) AS first_file,
       count(*) OVER (PARTITION BY entry_id) AS times_seen
FROM typed_postings
WHERE entry_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY source_file DESC, source_row DESC) = 1
