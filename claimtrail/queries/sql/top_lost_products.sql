-- Each carrier's ten costliest products.
-- uses: prepare_claims
SELECT carrier,
       row_number() OVER (PARTITION BY carrier ORDER BY coalesce(sum(cost), 0) DESC, upc)::INTEGER AS position,
       upc, coalesce(sum(cost), 0)::DECIMAL(28, 2) AS cost, count(*) AS line_count,
       count(DISTINCT folio) AS folio_count
FROM prepare_claims
WHERE upc IS NOT NULL
GROUP BY carrier, upc
QUALIFY position <= 10
