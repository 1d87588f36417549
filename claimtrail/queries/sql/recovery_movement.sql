-- Claims by their state at each cut and at the one before.
-- uses: prepare_claims, prepare_ledger, tracking_entries
WITH claims AS MATERIALIZED (SELECT *, row_number() OVER () AS line FROM prepare_claims),
states AS (
    SELECT line, cost, k.cut,
           CASE WHEN e.folio IS NULL THEN 'untracked'
                WHEN l.amount IS NOT NULL AND l.posted_at::DATE <= k.cut THEN 'found'
                ELSE 'open' END AS to_state
    FROM claims c
    JOIN tracking_cuts k ON c.reserved_at::DATE <= k.cut
    LEFT JOIN tracking_entries e ON e.folio = c.folio AND e.cut = k.cut
    LEFT JOIN prepare_ledger l ON l.ledger_ref = e.ledger_ref)
SELECT cut, from_state, to_state, count(*) AS line_count, coalesce(sum(cost), 0)::DECIMAL(28, 2) AS cost
FROM (SELECT *, lag(to_state, 1, 'new') OVER (PARTITION BY line ORDER BY cut) AS from_state FROM states)
GROUP BY ALL
