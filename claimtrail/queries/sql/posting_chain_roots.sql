-- Each entry's root, found by descending from the roots; entries never reached loop.
-- uses: distinct_entries
WITH RECURSIVE entries AS (FROM distinct_entries WHERE entry_id IS NOT NULL),
traced AS (
    SELECT entry_id, entry_id AS root_id, 0 AS depth FROM entries e
    WHERE NOT EXISTS (FROM entries p WHERE p.entry_id = e.invoice_ref)
    UNION ALL
    SELECT e.entry_id, root_id, depth + 1 FROM traced t JOIN entries e ON e.invoice_ref = t.entry_id)
SELECT entry_id, root_id, depth,
       CASE WHEN root_id IS NOT NULL
            THEN sum(coalesce(amount, 0)) OVER (PARTITION BY root_id) END::DECIMAL(28, 2) AS chain_amount,
       root_id IS NULL AS looped
FROM entries LEFT JOIN traced USING (entry_id)
