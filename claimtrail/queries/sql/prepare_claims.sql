-- One row per claim line.
-- uses: claim_lines
SELECT folio, location_id, location_id || ' - ' || location_name AS location, reserved_at,
       registered_at, upc, product_line, cost, carrier
FROM claim_lines
