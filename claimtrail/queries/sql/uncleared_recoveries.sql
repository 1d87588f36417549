-- Entries under a claim's reference whose last export shows no clearing.
-- uses: reconciled_claims, typed_postings
WITH entries AS (
    FROM typed_postings
    QUALIFY entry_id IS NULL
         OR row_number() OVER (PARTITION BY entry_id ORDER BY source_file DESC, source_row DESC) = 1)
SELECT source_file, source_row, entry_id, party_id, party_name, ledger_ref, posted_at, amount, folio_count,
       CASE WHEN posted_at::DATE <= DATE '2022-11-04'
            THEN DATE '2022-11-04' - posted_at::DATE END::INTEGER AS days_open
FROM entries
JOIN (SELECT ledger_ref, count(DISTINCT folio) AS folio_count FROM reconciled_claims GROUP BY ALL)
    USING (ledger_ref)
WHERE clearing_entry IS NULL
