-- The folios hit by 200 evenly spaced points.
-- uses: prepare_claims
WITH folios AS (
    SELECT folio, sum(cost)::DECIMAL(28, 2) AS cost,
           sum(sum(cost)) OVER (ORDER BY folio)::DECIMAL(28, 2) AS running_cost,
           sum(sum(cost)) OVER () AS claimed
    FROM prepare_claims
    WHERE folio IS NOT NULL
    GROUP BY folio
    HAVING sum(cost) > 0)
SELECT folio, cost, running_cost, count(*) AS hits
FROM folios JOIN range(1, 201) AS points(k)
  ON 400 * (running_cost - cost) < (2 * k - 1) * claimed AND (2 * k - 1) * claimed <= 400 * running_cost
GROUP BY ALL
