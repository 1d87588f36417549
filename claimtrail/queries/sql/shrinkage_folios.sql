-- Audited rows marked as shrinkage.
-- uses: audit_recovery
SELECT folio, location, reserved_at, carrier, case_id, doc_type, ledger_status, cost, audit_status
FROM audit_recovery
WHERE tracking_status = 'F4 DE MERMA'
