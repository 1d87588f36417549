-- Claims of a product at a site within a week of another folio's.
-- uses: prepare_claims
WITH losses AS (
    SELECT location_id, upc, folio, reserved_at::DATE AS reserved_on,
           coalesce(sum(cost), 0)::DECIMAL(28, 2) AS cost
    FROM prepare_claims
    GROUP BY ALL)
SELECT e.*, p.folio AS previous_folio, (e.reserved_on - p.reserved_on)::INTEGER AS days_between
FROM losses e JOIN losses p ON p.location_id = e.location_id AND p.upc = e.upc AND p.folio <> e.folio
WHERE e.reserved_on - p.reserved_on BETWEEN 1 AND 7 OR (e.reserved_on = p.reserved_on AND p.folio < e.folio)
QUALIFY row_number() OVER (PARTITION BY e.location_id, e.upc, e.folio, e.reserved_on
                           ORDER BY p.reserved_on DESC, p.folio DESC) = 1
