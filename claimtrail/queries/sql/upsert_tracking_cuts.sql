-- The last entry of every folio that was ever tracked.
-- uses: tracking_entries
SELECT folio, case_id, doc_type, ledger_ref, tracking_status,
       min(cut) OVER (PARTITION BY folio) AS first_cut, cut AS last_cut, next_cut IS NULL AS is_active
FROM tracking_entries
QUALIFY cut = max(cut) OVER (PARTITION BY folio)
