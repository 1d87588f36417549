-- Claims with or without a charged closure, and charged closures without a claim.
-- uses: prepare_claims
WITH charged AS (FROM closure_rows WHERE closure_status = 'Cierre x F4 cobrado a terceros')
SELECT folio, upc, cost, NULL::VARCHAR AS case_id,
       CASE WHEN EXISTS (FROM charged x WHERE x.folio IS NOT DISTINCT FROM c.folio)
            THEN 'P-CF11' ELSE 'N-CF11' END AS closure_match
FROM prepare_claims c
UNION ALL
SELECT folio, NULL, NULL, case_id, 'nf4_ycf11'
FROM charged x
WHERE NOT EXISTS (FROM prepare_claims c WHERE x.folio IS NOT DISTINCT FROM c.folio)
