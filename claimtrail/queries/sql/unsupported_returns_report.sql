-- The lines of returns without supporting documents.
-- uses: site_types
SELECT r.*, coalesce(site_type, 'OTROS') AS location_type
FROM return_lines r LEFT JOIN site_types s ON r.location_id = s.location_id
WHERE EXISTS (FROM unsupported_returns u WHERE u.return_id IS NOT DISTINCT FROM r.return_id)
