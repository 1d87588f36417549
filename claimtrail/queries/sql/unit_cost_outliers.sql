-- Lines whose unit cost is five times off their product's median.
-- uses: typed_writeoffs
WITH lines AS (FROM typed_writeoffs WHERE unit_cost > 0),
products AS (
    SELECT upc, list(unit_cost ORDER BY unit_cost)[(count(*) + 1) // 2] AS median_cost,
           count(*) AS peer_count
    FROM lines
    GROUP BY upc)
SELECT folio, location_id, upc, unit_cost, median_cost, peer_count,
       CASE WHEN unit_cost >= 5 * median_cost::DECIMAL(28, 2) THEN 'high'
            WHEN 5 * unit_cost::DECIMAL(28, 2) <= median_cost THEN 'low' END AS direction
FROM lines JOIN products USING (upc)
WHERE peer_count >= 5 AND direction IS NOT NULL
