-- The exact numbers of folios and products per site and month, which the sketches estimate.
-- uses: typed_writeoffs
SELECT ['location_month', 'location', 'month', 'all'][grouping(location_id, month) + 1] AS level,
       location_id, month, count(*) AS line_count, count(DISTINCT folio) AS folio_count,
       count(DISTINCT upc) AS upc_count
FROM (SELECT *, date_trunc('month', reserved_at)::DATE AS month
      FROM typed_writeoffs WHERE reserved_at IS NOT NULL)
GROUP BY CUBE (location_id, month)
