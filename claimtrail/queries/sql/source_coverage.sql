-- Folios by which sources know them.
-- uses: prepare_claims
WITH folios AS (
    SELECT EXISTS (FROM writeoff_lines x WHERE x.folio = f.folio) AS in_writeoffs,
           EXISTS (FROM prepare_claims x WHERE x.folio = f.folio) AS is_claim,
           EXISTS (FROM tracking_rows x WHERE x.folio = f.folio) AS in_tracking,
           EXISTS (FROM closure_rows x WHERE x.folio = f.folio) AS in_closures,
           EXISTS (FROM closure_rows x WHERE x.folio = f.folio
                   AND closure_status = 'Cierre x F4 cobrado a terceros') AS is_charged,
           (SELECT sum(cost) FROM prepare_claims x WHERE x.folio = f.folio) AS cost
    FROM (SELECT folio FROM writeoff_lines UNION SELECT folio FROM tracking_rows
          UNION SELECT folio FROM closure_rows) f
    WHERE folio IS NOT NULL)
SELECT * EXCLUDE (cost), count(*) AS folio_count, coalesce(sum(cost), 0)::DECIMAL(28, 2) AS claim_cost
FROM folios
GROUP BY ALL
