-- Each claimed reference against all its postings.
-- uses: reconciled_claims, distinct_entries
WITH totals AS (
    SELECT c.ledger_ref, c.cost, count(e.ledger_ref) AS posting_count,
           coalesce(max(l.amount), 0) AS first_amount,
           coalesce(sum(e.amount), 0)::DECIMAL(28, 2) AS posted_total
    FROM (SELECT ledger_ref, sum(cost)::DECIMAL(28, 2) AS cost FROM reconciled_claims GROUP BY 1) c
    LEFT JOIN prepare_ledger l ON l.ledger_ref = c.ledger_ref
    LEFT JOIN distinct_entries e ON e.ledger_ref = c.ledger_ref
    WHERE c.ledger_ref IS NOT NULL
    GROUP BY 1, 2)
SELECT *, (posted_total - cost)::DECIMAL(28, 2) AS balance,
       CASE WHEN posting_count = 0 THEN 'unposted' WHEN posted_total = cost THEN 'settled'
            WHEN posted_total < cost THEN 'short' ELSE 'over' END AS state
FROM totals
