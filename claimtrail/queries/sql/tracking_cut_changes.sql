-- Folios added, removed or changed between consecutive cuts.
-- uses: stripped_entries
SELECT * FROM (
    SELECT coalesce(n.cut, o.next_cut) AS cut, coalesce(n.folio, o.folio) AS folio,
           coalesce(n.previous_cut, o.cut) AS previous_cut,
           CASE WHEN o.folio IS NULL THEN 'added' WHEN n.folio IS NULL THEN 'removed' ELSE 'changed' END
               AS change,
           CASE WHEN n.folio = o.folio THEN concat_ws(',',
               CASE WHEN n.case_id IS DISTINCT FROM o.case_id THEN 'case_id' END,
               CASE WHEN n.doc_type IS DISTINCT FROM o.doc_type THEN 'doc_type' END,
               CASE WHEN n.ledger_ref IS DISTINCT FROM o.ledger_ref THEN 'ledger_ref' END,
               CASE WHEN n.tracking_status IS DISTINCT FROM o.tracking_status THEN 'tracking_status' END)
           END AS differing
    FROM stripped_entries n FULL JOIN stripped_entries o ON n.folio = o.folio AND n.previous_cut = o.cut)
WHERE cut IS NOT NULL AND previous_cut IS NOT NULL AND differing IS DISTINCT FROM ''
