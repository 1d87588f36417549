-- Each carrier's opened, closed and open cost on each day of the campaign.
-- uses: reconciled_claims
WITH spans AS (
    SELECT carrier, reserved_on AS opens,
           CASE WHEN recovered_on IS NOT NULL THEN greatest(reserved_on, recovered_on) END AS closes,
           sum(cost) AS cost
    FROM reconciled_claims
    GROUP BY ALL)
SELECT carrier, day,
       coalesce(sum(cost) FILTER (opens = day), 0)::DECIMAL(28, 2) AS opened_cost,
       coalesce(sum(cost) FILTER (closes = day), 0)::DECIMAL(28, 2) AS closed_cost,
       coalesce(sum(cost) FILTER (opens <= day AND (closes IS NULL OR closes > day)), 0)::DECIMAL(28, 2)
           AS open_cost
FROM (SELECT *, unnest(generate_series(DATE '2022-01-01', DATE '2022-11-04', INTERVAL 1 DAY))::DATE AS day
      FROM spans)
GROUP BY carrier, day
