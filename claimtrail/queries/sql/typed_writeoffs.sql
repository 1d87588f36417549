-- Write-off lines with money and dates converted; unreadable values are null.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(cost, '-?[0-9]{1,15}([.][0-9]+)?')
         THEN TRY_CAST(cost AS DECIMAL(18, 2)) END AS cost,
    CASE WHEN regexp_full_match(unit_cost, '-?[0-9]{1,15}([.][0-9]+)?')
         THEN TRY_CAST(unit_cost AS DECIMAL(18, 2)) END AS unit_cost,
    CASE WHEN reserved_at >= '1900' AND length(reserved_at) IN (10, 19)
          AND starts_with(strftime(TRY_CAST(reserved_at AS TIMESTAMP), '%Y-%m-%d %H:%M:%S'), reserved_at)
         THEN TRY_CAST(reserved_at AS TIMESTAMP) END AS reserved_at,
    CASE WHEN registered_at >= '1900' AND length(registered_at) IN (10, 19)
          AND starts_with(strftime(TRY_CAST(registered_at AS TIMESTAMP), '%Y-%m-%d %H:%M:%S'), registered_at)
         THEN TRY_CAST(registered_at AS TIMESTAMP) END AS registered_at)
FROM writeoff_lines
