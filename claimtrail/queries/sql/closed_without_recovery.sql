-- Folios closed as charged without money under any of their references.
-- uses: claim_lines, typed_postings
WITH closed AS (
    SELECT folio, min(TRY_CAST(closed_at AS TIMESTAMP)::DATE) FILTER (
               closed_at >= '1900' AND length(closed_at) IN (10, 19) AND starts_with(
                   strftime(TRY_CAST(closed_at AS TIMESTAMP), '%Y-%m-%d %H:%M:%S'), closed_at)
           ) AS closed_on
    FROM closure_rows
    WHERE closure_status = 'Cierre x F4 cobrado a terceros'
    GROUP BY folio)
SELECT folio, coalesce(sum(cost), 0)::DECIMAL(28, 2) AS cost, closed_on,
       closed_on > DATE '2022-11-04' AS after_cutoff,
       CASE WHEN closed_on <= DATE '2022-11-04' THEN DATE '2022-11-04' - closed_on END::INTEGER AS days_closed
FROM claim_lines c JOIN closed USING (folio)
WHERE NOT EXISTS (
    FROM tracking_rows t JOIN typed_postings p ON p.ledger_ref = replace(t.ledger_ref, '-', '')
    WHERE t.folio = c.folio AND p.amount <> 0)
GROUP BY folio, closed_on
