-- Cases whose cost differs from that of their claims.
-- uses: reconciled_claims, typed_cases
SELECT *, (claim_cost - case_cost)::DECIMAL(28, 2) AS difference,
       CASE WHEN case_cost IS NULL THEN 'no_case'
            WHEN claim_cost > case_cost THEN 'claim_higher' ELSE 'case_higher' END AS finding
FROM (SELECT case_id, count(DISTINCT folio) AS folio_count, sum(cost)::DECIMAL(28, 2) AS claim_cost
      FROM reconciled_claims WHERE tracking_match = 'yf4-ycd' GROUP BY case_id)
LEFT JOIN (SELECT case_id, coalesce(sum(case_cost), 0)::DECIMAL(28, 2) AS case_cost
           FROM typed_cases GROUP BY case_id) USING (case_id)
WHERE claim_cost IS DISTINCT FROM case_cost
