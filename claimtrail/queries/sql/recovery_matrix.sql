-- Cost by claim month and ledger month, on the campaign's axes.
-- uses: recovery_report
SELECT claim_month, position, max(claim_label) AS claim_label,
       max(cost) FILTER (ledger_month = 'Sep-21') AS sep_21,
       max(cost) FILTER (ledger_month = 'Oct-21') AS oct_21,
       max(cost) FILTER (ledger_month = 'Nov-21') AS nov_21,
       max(cost) FILTER (ledger_month = 'Dec-21') AS dec_21,
       max(cost) FILTER (ledger_month = 'Jan-22') AS jan_22,
       max(cost) FILTER (ledger_month = 'Feb-22') AS feb_22,
       max(cost) FILTER (ledger_month = 'Mar-22') AS mar_22,
       max(cost) FILTER (ledger_month = 'Apr-22') AS apr_22,
       max(cost) FILTER (ledger_month = 'May-22') AS may_22,
       max(cost) FILTER (ledger_month = 'Jun-22') AS jun_22,
       max(cost) FILTER (ledger_month = 'Jul-22') AS jul_22,
       max(cost) FILTER (ledger_month = 'Aug-22') AS aug_22,
       max(cost) FILTER (ledger_month = 'Sep-22') AS sep_22,
       max(cost) FILTER (ledger_month = 'Oct-22') AS oct_22,
       max(cost) FILTER (ledger_month = 'Pendiente recobro') AS pending
FROM (SELECT strftime(make_date(2022, n, 1), '%b') AS claim_month, n::INTEGER AS position
      FROM range(1, 12) AS months(n))
LEFT JOIN recovery_report USING (claim_month)
GROUP BY claim_month, position
