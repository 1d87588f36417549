-- Audited rows and their cost per status; the totals of one cut's audit.
-- uses: audit_recovery
SELECT audit_status, early_posting, count(*) AS row_count, count(case_created_at) AS with_case,
       sum(cost)::DECIMAL(28, 2) AS cost
FROM audit_recovery
GROUP BY ALL
