-- Cost per accounting document.
-- uses: reconcile_folios
SELECT doc_type, ledger_ref, tracking_status, posted_at, clearing_entry, created_by, ledger_carrier,
       posting_type, amount, ledger_status, sum(cost)::DECIMAL(28, 2) AS cost
FROM reconcile_folios
GROUP BY ALL
