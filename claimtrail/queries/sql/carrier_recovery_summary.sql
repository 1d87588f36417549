-- Cost per carrier that is, and is not, in the ledger.
-- uses: reconciled_claims
SELECT carrier, ledger_status, count(*) AS line_count, count(DISTINCT folio) AS folio_count,
       sum(cost)::DECIMAL(28, 2) AS cost,
       sum(cost)::DOUBLE / nullif(sum(sum(cost)) OVER (PARTITION BY carrier), 0)::DOUBLE AS cost_share
FROM reconciled_claims
GROUP BY carrier, ledger_status
