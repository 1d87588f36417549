-- The month matrix of product line j11 in wide form, in calendar order.
-- uses: product_line_report
SELECT claim_month,
       row_number() OVER (ORDER BY try_strptime(claim_month, '%b') NULLS LAST)::INTEGER AS position,
       claim_label,
       max(cost) FILTER (ledger_month = 'Jan') AS cost_jan,
       max(cost) FILTER (ledger_month = 'Feb') AS cost_feb,
       max(cost) FILTER (ledger_month = 'Mar') AS cost_mar,
       max(cost) FILTER (ledger_month = 'Apr') AS cost_apr,
       max(cost) FILTER (ledger_month = 'May') AS cost_may,
       max(cost) FILTER (ledger_month = 'Jun') AS cost_jun,
       max(cost) FILTER (ledger_month = 'Jul') AS cost_jul,
       max(cost) FILTER (ledger_month = 'Aug') AS cost_aug,
       max(cost) FILTER (ledger_month = 'Sep') AS cost_sep,
       max(cost) FILTER (ledger_month = 'Oct') AS cost_oct,
       max(cost) FILTER (ledger_month = 'Nov') AS cost_nov,
       max(cost) FILTER (ledger_month = 'Dec') AS cost_dec,
       max(cost) FILTER (ledger_month = 'En espera') AS cost_waiting,
       max(cost) FILTER (ledger_month = 'Total') AS cost_total
FROM product_line_report
GROUP BY claim_month, claim_label
