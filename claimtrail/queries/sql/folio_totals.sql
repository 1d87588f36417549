-- Folio rows and their cost per ledger status; what a backfill reports for each cut.
-- uses: reconcile_folios
SELECT ledger_status, count(*) AS row_count, count(DISTINCT folio) AS folio_count,
       sum(cost)::DECIMAL(28, 2) AS cost
FROM reconcile_folios
GROUP BY ALL
