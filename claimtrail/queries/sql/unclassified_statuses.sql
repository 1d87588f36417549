-- Tracking statuses of rows without an audit status.
-- uses: audit_recovery
SELECT tracking_status, count(*) AS row_count, sum(cost)::DECIMAL(28, 2) AS cost
FROM audit_recovery
WHERE audit_status IS NULL
GROUP BY ALL
