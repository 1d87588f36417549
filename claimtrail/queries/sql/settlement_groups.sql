-- The lowest folio that each folio reaches through shared cases, references and clearing entries.
-- uses: typed_postings
WITH RECURSIVE held AS (
    SELECT DISTINCT t.folio, p.ledger_ref, p.clearing_entry
    FROM tracking_rows t JOIN typed_postings p ON replace(t.ledger_ref, '-', '') = p.ledger_ref),
ties AS (
    SELECT folio, 'case ' || case_id AS tie FROM tracking_rows
    UNION SELECT folio, 'reference ' || ledger_ref FROM held
    UNION SELECT folio, 'clearing ' || clearing_entry FROM held),
spokes AS (
    SELECT folio, min(folio) OVER (PARTITION BY tie) AS hub FROM ties
    WHERE folio IS NOT NULL AND tie IS NOT NULL),
links AS (SELECT folio AS a, hub AS b FROM spokes UNION SELECT hub, folio FROM spokes),
reached AS (
    SELECT DISTINCT folio, folio AS origin FROM tracking_rows WHERE folio IS NOT NULL
    UNION
    SELECT b, origin FROM reached JOIN links ON a = folio WHERE origin < b)
SELECT folio, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS folio_count
FROM reached
GROUP BY folio
