-- Audit statuses ranked by cost.
-- uses: audit_recovery
SELECT audit_status, count(*) AS row_count, sum(cost)::DECIMAL(28, 2) AS cost,
       row_number() OVER (ORDER BY sum(cost) DESC, audit_status)::INTEGER AS position
FROM audit_recovery
WHERE audit_status IS NOT NULL
GROUP BY audit_status
