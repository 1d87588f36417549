-- The month matrix of product line j11, with totals.
-- uses: reconciled_claims
WITH lines AS (
    SELECT strftime(reserved_at, '%b') AS claimed, coalesce(strftime(posted_at, '%b'), 'En espera') AS posted,
           posting_type, cost
    FROM reconciled_claims
    WHERE product_line = 'j11'),
cells AS (
    SELECT claimed, posted, count(posting_type) AS posting_count, sum(cost)::DECIMAL(28, 2) AS cost,
           ' $' || format('{:,}', round_even(sum(cost) / 1e6, 0)::BIGINT) || 'M' AS millions
    FROM lines
    GROUP BY CUBE (claimed, posted)
    HAVING count(*) > 0)
SELECT coalesce(x.claimed, 'Total') AS claim_month, coalesce(x.posted, 'Total') AS ledger_month,
       coalesce(x.claimed || r.millions, 'Total') AS claim_label,
       coalesce(x.posted || c.millions, 'Total') AS ledger_label,
       x.posting_count, x.cost, '$ ' || format('{:,}', round_even(x.cost, 0)::BIGINT) AS display
FROM cells x
LEFT JOIN cells r ON r.claimed = x.claimed AND r.posted IS NULL
LEFT JOIN cells c ON c.posted = x.posted AND c.claimed IS NULL
