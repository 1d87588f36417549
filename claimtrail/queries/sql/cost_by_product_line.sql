-- Claimed cost per product line.
-- uses: prepare_claims
SELECT product_line, count(*) AS line_count, coalesce(sum(cost), 0)::DECIMAL(28, 2) AS cost
FROM prepare_claims
WHERE product_line IS NOT NULL
GROUP BY ALL
