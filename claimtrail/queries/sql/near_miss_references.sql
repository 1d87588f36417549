-- The closest ledger reference of each unmatched tracking reference, by exhaustive comparison.
WITH cores AS (
    SELECT DISTINCT side, replace(ledger_ref, '-', '') AS ledger_ref,
           upper(regexp_replace(ledger_ref, '[^A-Za-z0-9]', '', 'g')) AS core
    FROM (SELECT 'tracking' AS side, ledger_ref FROM tracking_rows
          UNION SELECT 'ledger', ledger_ref FROM ledger_postings)),
posted AS (FROM cores WHERE side = 'ledger' AND length(core) >= 6),
unmatched AS (FROM cores WHERE side = 'tracking' AND length(core) >= 6
              AND ledger_ref NOT IN (SELECT ledger_ref FROM posted))
SELECT t.ledger_ref AS tracking_ref,
       first(l.ledger_ref ORDER BY t.core <> l.core, l.ledger_ref) AS suggested_ref,
       min(levenshtein(t.core, l.core))::INTEGER AS distance, count(*) AS candidate_count
FROM unmatched t JOIN posted l ON levenshtein(t.core, l.core) <= 1
GROUP BY 1
