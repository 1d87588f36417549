-- Lines and cost per type and state code, and in all.
-- uses: typed_writeoffs
SELECT grouping(type_code) = 1 AS is_total, type_code, state_code, count(*) AS line_count,
       coalesce(sum(cost), 0)::DECIMAL(28, 2) AS cost
FROM typed_writeoffs
GROUP BY GROUPING SETS ((type_code, state_code), ())
