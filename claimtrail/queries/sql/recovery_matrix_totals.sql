-- Every cell of the month matrix, with totals.
-- uses: recovery_report
WITH matrix_rows AS (
    SELECT DISTINCT claim_label, month(strptime(claim_month, '%b')) AS place FROM recovery_report
    UNION SELECT 'Total', 13 FROM recovery_report),
matrix_columns AS (
    SELECT DISTINCT ledger_month,
           coalesce(strftime(try_strptime(ledger_month, '%b-%y'), '%y%m'), 'pending') AS place
    FROM recovery_report
    UNION SELECT 'Total', 'total' FROM recovery_report),
cells AS (
    SELECT r.claim_label, c.ledger_month,
           dense_rank() OVER (ORDER BY r.place)::INTEGER AS row_position,
           dense_rank() OVER (ORDER BY c.place)::INTEGER AS column_position,
           (SELECT sum(cost) FROM recovery_report x
            WHERE r.claim_label IN (x.claim_label, 'Total')
              AND c.ledger_month IN (x.ledger_month, 'Total'))::DECIMAL(28, 2) AS cost
    FROM matrix_rows r, matrix_columns c)
SELECT *, '$ ' || format('{:,}', round_even(cost / 1e6, 0)::BIGINT) || 'M' AS display
FROM cells
