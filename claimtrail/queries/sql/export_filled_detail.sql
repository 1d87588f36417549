-- The detail with placeholders in place of nulls.
-- uses: reconcile_detail
SELECT coalesce(folio, 'nan') AS folio,
       coalesce(location_id, 'nan') AS location_id,
       coalesce(location, 'nan') AS location,
       coalesce(reserved_at, TIMESTAMP '2000-01-01') AS reserved_at,
       coalesce(registered_at, TIMESTAMP '2000-01-01') AS registered_at,
       coalesce(upc, 'nan') AS upc,
       coalesce(product_line, 'nan') AS product_line,
       cost,
       coalesce(carrier, 'nan') AS carrier,
       coalesce(closure_match, 'nan') AS closure_match,
       coalesce(case_id, 'nan') AS case_id,
       coalesce(doc_type, 'nan') AS doc_type,
       coalesce(ledger_ref, 'nan') AS ledger_ref,
       coalesce(tracking_status, 'nan') AS tracking_status,
       tracking_match,
       coalesce(posted_at, TIMESTAMP '2000-01-01') AS posted_at,
       coalesce(clearing_entry, 'nan') AS clearing_entry,
       coalesce(created_by, 'nan') AS created_by,
       coalesce(ledger_carrier, 'nan') AS ledger_carrier,
       coalesce(posting_type, 'nan') AS posting_type,
       amount,
       ledger_status
FROM reconcile_detail
