-- Case lines with cost and date converted.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(case_cost, '-?[0-9]{1,15}([.][0-9]+)?')
         THEN TRY_CAST(case_cost AS DECIMAL(18, 2)) END AS case_cost,
    CASE WHEN case_created_at >= '1900' AND length(case_created_at) IN (10, 19)
          AND starts_with(strftime(TRY_CAST(case_created_at AS TIMESTAMP), '%Y-%m-%d %H:%M:%S'), case_created_at)
         THEN TRY_CAST(case_created_at AS TIMESTAMP) END AS case_created_at)
FROM case_lines
