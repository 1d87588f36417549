-- Claims and tracked folios with their ledger data, before missing money becomes 0.
-- uses: prepare_claims, prepare_tracking, prepare_ledger
SELECT coalesce(c.folio, t.folio) AS folio, c.* EXCLUDE (folio),
       t.case_id, t.doc_type, t.ledger_ref, t.tracking_status,
       CASE WHEN c.reserved_at IS NULL THEN 'nf4-ycd'
            WHEN t.case_id IS NULL THEN 'yf4-ncd' ELSE 'yf4-ycd' END AS tracking_match,
       l.posted_at, l.clearing_entry, l.created_by, l.ledger_carrier, l.posting_type, l.amount,
       CASE WHEN l.amount IS NULL THEN 'No encontrado en SAP' ELSE 'Encontrado en SAP' END AS ledger_status
FROM prepare_claims c
FULL JOIN prepare_tracking t ON c.folio IS NOT DISTINCT FROM t.folio
LEFT JOIN prepare_ledger l ON t.ledger_ref = l.ledger_ref
