-- Cost by claim month and by month of recovery.
-- uses: audit_recovery
WITH cells AS (
    SELECT claim_month,
           CASE WHEN audit_status IN (
                    'FELE encontrada en SAP', 'NC encontrada en SAP', 'REXO encontrado en SAP',
                    'CXC encontrado en SAP', 'NC encontrada en SAP + Registro SAP anterior a F4')
                THEN ledger_month ELSE 'Pendiente recobro' END AS ledger_month,
           count(posting_type) AS posting_count, sum(cost)::DECIMAL(28, 2) AS cost
    FROM audit_recovery
    GROUP BY 1, 2)
SELECT claim_month, ledger_month,
       claim_month || ' $'
           || format('{:,}', round_even(sum(cost) OVER (PARTITION BY claim_month) / 1e6, 0)::BIGINT)
           || 'M' AS claim_label,
       posting_count, cost
FROM cells
WHERE claim_month IS NOT NULL AND ledger_month IS NOT NULL
