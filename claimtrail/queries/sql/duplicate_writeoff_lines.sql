-- Reserved lines whose folio and product occur together more than once.
-- uses: typed_writeoffs
SELECT folio, upc, location_id, cause, reserved_at, cost,
       count(*) OVER (PARTITION BY folio, upc) AS pair_count
FROM typed_writeoffs
QUALIFY pair_count > 1 AND type_code = '4' AND state_code = '2'
