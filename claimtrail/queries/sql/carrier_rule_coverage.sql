-- The claims that each carrier rule matches and wins.
-- uses: claim_lines
WITH texts AS (
    SELECT lower(destination) AS destination, carrier AS winner, count(*) AS lines, sum(cost) AS cost
    FROM claim_lines
    GROUP BY 1, 2)
SELECT rule_number, carrier, coalesce(sum(lines), 0)::BIGINT AS matched_lines,
       coalesce(sum(lines) FILTER (winner IS NOT DISTINCT FROM carrier), 0)::BIGINT AS won_lines,
       coalesce(sum(cost) FILTER (winner IS NOT DISTINCT FROM carrier), 0)::DECIMAL(28, 2) AS won_cost,
       coalesce(sum(cost) FILTER (winner <> carrier), 0)::DECIMAL(28, 2) AS lost_cost
FROM (FROM carrier_rules UNION ALL SELECT 0, NULL, NULL)
LEFT JOIN texts ON CASE WHEN rule_number = 0 THEN winner IS NULL ELSE regexp_matches(destination, pattern) END
GROUP BY rule_number, carrier
