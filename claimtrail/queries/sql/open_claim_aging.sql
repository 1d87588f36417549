-- Claims not in the ledger, by carrier and age at the cutoff.
-- uses: reconciled_claims
SELECT carrier,
       CASE WHEN age < 0 THEN 'after cutoff' WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60'
            WHEN age <= 90 THEN '61-90' WHEN age <= 180 THEN '91-180' ELSE 'over 180' END AS age_band,
       count(*) AS line_count, count(DISTINCT folio) AS folio_count, sum(cost)::DECIMAL(28, 2) AS cost,
       max(age)::INTEGER AS oldest_days
FROM (SELECT *, DATE '2022-11-04' - reserved_on AS age FROM reconciled_claims WHERE NOT is_found)
GROUP BY ALL
