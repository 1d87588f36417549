-- The claim lines of product line j11, each with the statuses of its audited folio.
-- uses: audit_recovery, recovery_states
SELECT c.folio, c.reserved_at, upc, coalesce(cost, 0) AS cost, tracking_status, recovery_state,
       audit_status
FROM prepare_claims c
JOIN (SELECT DISTINCT folio, reserved_at, tracking_status, audit_status FROM audit_recovery) a
  ON a.folio IS NOT DISTINCT FROM c.folio AND a.reserved_at = c.reserved_at
LEFT JOIN recovery_states ON status IS NOT DISTINCT FROM tracking_status
WHERE product_line = 'j11'
