-- Each product line's cost by recovery state.
-- uses: reconciled_claims, recovery_states
WITH lines AS (
    SELECT product_line, cost, sum(cost) OVER (PARTITION BY product_line) AS line_total,
           regexp_replace(tracking_status, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped
    FROM reconciled_claims
    WHERE product_line IS NOT NULL)
SELECT product_line, recovery_state, sum(cost)::DECIMAL(28, 2) AS cost,
       row_number() OVER (PARTITION BY product_line ORDER BY sum(cost) DESC, recovery_state)::INTEGER
           AS position,
       max(line_total)::DECIMAL(28, 2) AS line_total
FROM lines JOIN recovery_states ON status IS NOT DISTINCT FROM stripped
GROUP BY product_line, recovery_state
