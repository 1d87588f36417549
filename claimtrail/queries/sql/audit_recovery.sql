-- Folio rows with their audit status.
-- uses: attach_cases
WITH judged AS (
    SELECT *,
           CASE WHEN ledger_status = 'No encontrado en SAP' THEN ' no' ELSE '' END AS negation,
           case_created_at IS NULL AND tracking_status IS NULL AS is_unknown,
           ledger_status = 'No encontrado en SAP' AND reserved_at <= TIMESTAMP '2022-03-31' AS is_aged,
           posted_at < reserved_at - INTERVAL 30 DAY AS is_early
    FROM attach_cases)
SELECT * EXCLUDE (negation, is_unknown, is_aged, is_early),
       CASE WHEN tracking_status = 'PENDIENTE' THEN 'Docuemento contable pendiente' ELSE
           CASE WHEN is_unknown AND reserved_at <= TIMESTAMP '2022-11-04'
                    THEN 'No presentes en base de CD'
                WHEN is_unknown AND reserved_at > TIMESTAMP '2022-11-04'
                    THEN 'F4 realizados después de fecha de corte'
                WHEN doc_type IN ('FELE', 'NC') THEN doc_type || negation || ' encontrada en SAP'
                WHEN doc_type = 'RECIBO DE EXONERACION' THEN 'REXO' || negation || ' encontrado en SAP'
                WHEN doc_type = 'CXC' THEN 'CXC' || negation || ' encontrado en SAP' END
           || CASE WHEN is_aged THEN ' + F4 con fecha reserva mayor a 60 días' ELSE '' END
           || CASE WHEN is_early THEN ' + Registro SAP anterior a F4' ELSE '' END
       END AS audit_status,
       CASE WHEN is_early THEN 'y' END AS early_posting
FROM judged
