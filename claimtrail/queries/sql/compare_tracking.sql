-- Claims with or without a tracking row, and tracked folios without a claim.
-- uses: reconciled_lines
SELECT folio, reserved_at, upc, cost, carrier, case_id, doc_type, ledger_ref, tracking_status,
       tracking_match
FROM reconciled_lines
