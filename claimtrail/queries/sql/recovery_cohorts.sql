-- The recovered cost of each month's claims, 0 to 12 months on.
-- uses: reconciled_claims
SELECT *, recovered_cost::DOUBLE / nullif(cohort_cost, 0)::DOUBLE AS recovered_share
FROM (
    SELECT date_trunc('month', reserved_on)::DATE AS cohort, n::INTEGER AS months_after,
           sum(cost)::DECIMAL(28, 2) AS cohort_cost,
           coalesce(sum(cost) FILTER (date_diff('month', reserved_on, recovered_on) <= n), 0)::DECIMAL(28, 2)
               AS recovered_cost
    FROM (SELECT *, unnest(range(13)) AS n FROM reconciled_claims)
    GROUP BY 1, 2)
