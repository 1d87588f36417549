-- Cost per posted reference and claim month.
-- uses: attach_cases
SELECT ledger_ref, claim_month, ledger_month, amount, count(posting_type) AS posting_count,
       sum(cost)::DECIMAL(28, 2) AS cost
FROM attach_cases
WHERE ledger_ref IS NOT NULL AND claim_month IS NOT NULL AND ledger_month IS NOT NULL
GROUP BY ALL
