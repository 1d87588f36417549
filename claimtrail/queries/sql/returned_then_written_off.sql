-- Claims with the latest return of their product at their site in the 30 days before.
-- uses: prepare_claims
WITH claims AS MATERIALIZED (SELECT *, row_number() OVER () AS line FROM prepare_claims),
dated_returns AS (
    SELECT return_id, location_id, upc,
    CASE WHEN returned_at >= '1900' AND length(returned_at) IN (10, 19)
          AND starts_with(strftime(TRY_CAST(returned_at AS TIMESTAMP), '%Y-%m-%d %H:%M:%S'), returned_at)
         THEN TRY_CAST(returned_at AS TIMESTAMP) END AS returned_at
    FROM return_lines
    WHERE return_id IS NOT NULL)
SELECT folio, location_id, upc, reserved_at, cost, return_id,
       (reserved_at::DATE - returned_at::DATE)::INTEGER AS days_between,
       EXISTS (FROM unsupported_returns u WHERE u.return_id = r.return_id) AS unsupported
FROM claims JOIN dated_returns r USING (location_id, upc)
WHERE days_between BETWEEN 0 AND 30
QUALIFY row_number() OVER (PARTITION BY line ORDER BY days_between, return_id) = 1
