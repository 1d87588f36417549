-- The filled fields of unsupported return lines per type of site.
-- uses: unsupported_returns_report
SELECT location_type, count(*) AS line_count, count(return_id) AS return_id_count,
       count(location_id) AS location_id_count, count(returned_at) AS returned_at_count,
       count(upc) AS upc_count, count(quantity) AS quantity_count, count(cost) AS cost_count,
       count(reason) AS reason_count
FROM unsupported_returns_report
GROUP BY ALL
