-- Every claim line and every tracked folio without a claim.
-- uses: reconciled_lines
SELECT folio, location_id, location, reserved_at, registered_at, upc, product_line,
       coalesce(cost, 0) AS cost, carrier,
       CASE WHEN tracking_match = 'nf4-ycd' THEN NULL
            WHEN EXISTS (FROM closure_rows x WHERE x.folio IS NOT DISTINCT FROM r.folio
                         AND closure_status = 'Cierre x F4 cobrado a terceros') THEN 'P-CF11'
            ELSE 'N-CF11' END AS closure_match,
       case_id, doc_type, ledger_ref, tracking_status, tracking_match, posted_at, clearing_entry,
       created_by, ledger_carrier, posting_type, coalesce(amount, 0) AS amount, ledger_status
FROM reconciled_lines r
