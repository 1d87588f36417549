-- Rows and cost at each stage.
-- uses: typed_writeoffs, reconcile_documents, audit_recovery
SELECT stage, row_count, coalesce(cost, 0)::DECIMAL(28, 2) AS cost
FROM (
    SELECT 'writeoffs', count(*), sum(cost) FROM typed_writeoffs
    UNION ALL SELECT 'written_off', count(*), sum(cost) FROM typed_writeoffs WHERE type_code = '4'
    UNION ALL SELECT 'reserved', count(*), sum(cost) FROM typed_writeoffs
        WHERE type_code = '4' AND state_code = '2'
    UNION ALL SELECT 'in_period', count(*), sum(cost) FROM typed_writeoffs
        WHERE type_code = '4' AND state_code = '2' AND reserved_at >= TIMESTAMP '2022-01-01'
    UNION ALL SELECT 'claims', count(*), sum(cost) FROM prepare_claims
    UNION ALL SELECT 'detail', count(*), sum(cost) FROM reconciled_lines
    UNION ALL SELECT 'folios', count(*), sum(cost) FROM reconcile_folios
    UNION ALL SELECT 'documents', count(*), sum(cost) FROM reconcile_documents
    UNION ALL SELECT 'audited', count(*), sum(cost) FROM audit_recovery
) AS stages(stage, row_count, cost)
