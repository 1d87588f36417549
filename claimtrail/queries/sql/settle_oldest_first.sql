-- The overlap of each debt with each payment of its reference, both laid end to end.
-- uses: reconciled_claims, distinct_entries
WITH debts AS (
    SELECT ledger_ref, folio, reserved_on, sum(cost) AS owed,
           sum(sum(cost)) OVER (PARTITION BY ledger_ref ORDER BY reserved_on, folio) AS owed_so_far
    FROM reconciled_claims
    WHERE folio IS NOT NULL
    GROUP BY 1, 2, 3
    HAVING sum(cost) > 0),
payments AS (
    SELECT *, sum(amount) OVER (PARTITION BY ledger_ref ORDER BY posted_at, source_file, source_row)
                  AS paid_so_far
    FROM distinct_entries
    WHERE amount > 0 AND posted_at IS NOT NULL)
SELECT ledger_ref, folio, reserved_on, source_file, source_row, posted_at, moved::DECIMAL(18, 2) AS applied
FROM (SELECT *, least(owed_so_far, paid_so_far) - greatest(owed_so_far - owed, paid_so_far - amount) AS moved
      FROM debts JOIN payments USING (ledger_ref))
WHERE moved > 0
