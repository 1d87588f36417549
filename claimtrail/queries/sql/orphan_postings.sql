-- Posted references that no claim reaches.
-- uses: reconciled_claims
SELECT ledger_ref, posted_at, amount, ledger_carrier,
       CASE WHEN ledger_ref IN (SELECT ledger_ref FROM prepare_tracking) THEN 'no_claim'
            WHEN ledger_ref IN (SELECT replace(ledger_ref, '-', '') FROM tracking_rows) THEN 'discarded_row'
            ELSE 'untracked' END AS reason
FROM prepare_ledger l
WHERE NOT EXISTS (FROM reconciled_claims c WHERE c.ledger_ref = l.ledger_ref)
