-- Cost per folio, location, reservation time and carrier.
-- uses: reconciled_lines
SELECT folio, location, reserved_at, carrier, case_id, doc_type, ledger_ref, tracking_status, posted_at,
       clearing_entry, created_by, ledger_carrier, posting_type, coalesce(amount, 0) AS amount,
       ledger_status, coalesce(sum(cost), 0)::DECIMAL(28, 2) AS cost
FROM reconciled_lines
GROUP BY ALL
