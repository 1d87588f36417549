-- The two sides of matching by amount: folios not found in the ledger, and unclaimed postings.
-- uses: orphan_postings
SELECT 'folio' AS side, folio AS id, sum(cost) AS amount, min(reserved_on) AS day
FROM reconciled_claims
WHERE folio IS NOT NULL AND NOT is_found
GROUP BY folio
HAVING sum(cost) > 0
UNION ALL
SELECT 'posting', ledger_ref, amount, posted_at::DATE
FROM orphan_postings
WHERE amount IS NOT NULL AND posted_at IS NOT NULL
