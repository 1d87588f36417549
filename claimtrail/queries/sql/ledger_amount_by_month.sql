-- Amounts of tracked references per posting month.
-- uses: prepare_ledger, prepare_tracking
SELECT strftime(posted_at, '%b-%y') AS ledger_month, count(*) AS reference_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM prepare_ledger
WHERE posted_at IS NOT NULL AND ledger_ref IN (SELECT ledger_ref FROM prepare_tracking)
GROUP BY ALL
