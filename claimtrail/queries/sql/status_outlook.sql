-- The chance of being at the goal status after 1 to 12 steps of the observed chain.
-- uses: stripped_entries
WITH RECURSIVE moves AS (
    SELECT o.tracking_status AS origin, n.tracking_status AS target, count(*) AS moved,
           sum(count(*)) OVER (PARTITION BY o.tracking_status)::BIGINT AS move_count
    FROM stripped_entries o JOIN stripped_entries n ON n.folio = o.folio AND n.cut = o.next_cut
    WHERE o.tracking_status <> 'OK ENVIADO A CONTABILIDAD' AND n.tracking_status IS NOT NULL
    GROUP BY 1, 2),
chain AS (
    SELECT origin, target, moved / move_count AS chance FROM moves
    UNION ALL SELECT 'OK ENVIADO A CONTABILIDAD', 'OK ENVIADO A CONTABILIDAD', 1),
walks AS (
    SELECT origin, target, 1 AS steps, chance FROM chain
    UNION ALL
    SELECT w.origin, c.target, w.steps + 1, sum(w.chance * c.chance)
    FROM walks w JOIN chain c ON c.origin = w.target
    WHERE w.steps < 12
    GROUP BY 1, 2, 3)
SELECT s.origin AS tracking_status, s.steps::INTEGER AS cuts_ahead, move_count,
       coalesce(chance, 0) AS chance
FROM (SELECT DISTINCT origin, move_count, unnest(range(1, 13)) AS steps FROM moves) s
LEFT JOIN walks w ON w.origin = s.origin AND w.steps = s.steps AND w.target = 'OK ENVIADO A CONTABILIDAD'
