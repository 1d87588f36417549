-- The versions of cases that have several.
-- uses: case_totals
SELECT *, count(*) OVER (PARTITION BY case_id) AS version_count
FROM case_totals
QUALIFY version_count > 1
