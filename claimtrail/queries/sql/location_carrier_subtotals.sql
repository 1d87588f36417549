-- Cost by site type, site and carrier, with subtotals.
-- uses: reconciled_claims, site_types
SELECT CASE grouping(location_type, location_id, carrier)
           WHEN 0 THEN 'carrier' WHEN 1 THEN 'location' WHEN 3 THEN 'type' ELSE 'all' END AS level,
       location_type, location_id, carrier, count(*) AS line_count, sum(cost)::DECIMAL(28, 2) AS cost,
       coalesce(sum(cost) FILTER (is_found), 0)::DECIMAL(28, 2) AS found_cost
FROM (SELECT *, coalesce(site_type, 'OTROS') AS location_type
      FROM reconciled_claims LEFT JOIN site_types USING (location_id))
GROUP BY ROLLUP (location_type, location_id, carrier)
HAVING count(*) > 0
