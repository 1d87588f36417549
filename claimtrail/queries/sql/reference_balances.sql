-- Each reference's amount less its cost.
-- uses: audit_recovery
SELECT ledger_ref, max(amount) AS amount, count(posting_type) AS posting_count,
       sum(cost)::DECIMAL(28, 2) AS cost, (max(amount) - sum(cost))::DECIMAL(28, 2) AS balance
FROM audit_recovery
WHERE ledger_ref IS NOT NULL
GROUP BY ledger_ref
