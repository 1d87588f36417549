-- Days from reservation to posting per carrier.
-- uses: reconcile_folios
SELECT carrier, count(*) AS row_count, count(*) FILTER (days < 0) AS negative_count, avg(days) AS mean_days,
       list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
       list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days,
       max(days) AS max_days
FROM (SELECT carrier, (posted_at::DATE - reserved_at::DATE)::INTEGER AS days
      FROM reconcile_folios WHERE ledger_status = 'Encontrado en SAP')
WHERE days IS NOT NULL
GROUP BY carrier
