-- The claim lines of the detail, with the day on which each was recovered, if any.
-- uses: reconciled_lines
SELECT * REPLACE (coalesce(cost, 0) AS cost), amount IS NOT NULL AS is_found,
       reserved_at::DATE AS reserved_on,
       CASE WHEN amount IS NOT NULL THEN posted_at::DATE END AS recovered_on
FROM reconciled_lines
WHERE tracking_match <> 'nf4-ycd'
