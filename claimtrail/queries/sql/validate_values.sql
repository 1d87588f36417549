-- The distinct money and date texts that cannot be read.
WITH texts(table_name, column_name, is_money, raw_value) AS (
    SELECT 'writeoff_lines', 'cost', true, cost FROM writeoff_lines
    UNION ALL SELECT 'writeoff_lines', 'reserved_at', false, reserved_at FROM writeoff_lines
    UNION ALL SELECT 'writeoff_lines', 'registered_at', false, registered_at FROM writeoff_lines
    UNION ALL SELECT 'ledger_postings', 'amount', true, amount FROM ledger_postings
    UNION ALL SELECT 'ledger_postings', 'posted_at', false, posted_at FROM ledger_postings
    UNION ALL SELECT 'case_lines', 'case_cost', true, case_cost FROM case_lines
    UNION ALL SELECT 'case_lines', 'case_created_at', false, case_created_at FROM case_lines)
SELECT table_name, column_name, raw_value, count(*) AS row_count
FROM texts
WHERE raw_value IS NOT NULL AND CASE
    WHEN is_money THEN regexp_full_match(raw_value, '-?[0-9]{1,15}([.][0-9]+)?')
    ELSE raw_value >= '1900' AND length(raw_value) IN (10, 19)
         AND starts_with(strftime(TRY_CAST(raw_value AS TIMESTAMP), '%Y-%m-%d %H:%M:%S'), raw_value)
    END IS NOT TRUE
GROUP BY ALL
