-- Runs of consecutive cuts in which a folio held one status.
-- uses: stripped_entries
SELECT folio, min(cut) AS valid_from, last(next_cut ORDER BY cut) AS valid_to, tracking_status,
       count(*) AS cut_count
FROM (SELECT *, step - row_number() OVER (PARTITION BY folio, tracking_status ORDER BY cut) AS island
      FROM stripped_entries)
GROUP BY folio, tracking_status, island
