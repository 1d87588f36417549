-- Unclaimed tracked folios that equal an untracked claim's once padding and zeros are ignored.
-- uses: prepare_claims, prepare_tracking
WITH folios AS (
    SELECT folio, cost, source_file, source_row,
           regexp_replace(folio, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS bare,
           CASE WHEN regexp_full_match(bare, '[0-9]+([.]0+)?')
                THEN split_part(bare, '.', 1)::HUGEINT::VARCHAR ELSE bare END AS number
    FROM (SELECT folio, coalesce(sum(cost), 0)::DECIMAL(28, 2) AS cost FROM prepare_claims GROUP BY 1)
    FULL JOIN prepare_tracking USING (folio))
SELECT t.source_file, t.source_row, t.folio, min(c.folio) AS suggested_folio,
       arg_min(c.cost, c.folio) AS cost, count(*) AS candidate_count
FROM folios t JOIN folios c USING (number)
WHERE t.cost IS NULL AND c.source_row IS NULL
GROUP BY 1, 2, 3
