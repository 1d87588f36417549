-- The cost of each version of each case.
-- uses: typed_cases
SELECT case_id, case_created_at, case_owner, case_state, case_service, case_group,
       coalesce(sum(case_cost), 0)::DECIMAL(28, 2) AS case_cost
FROM typed_cases
WHERE case_id IS NOT NULL AND case_created_at IS NOT NULL AND case_owner IS NOT NULL
  AND case_state IS NOT NULL AND case_service IS NOT NULL AND case_group IS NOT NULL
GROUP BY ALL
