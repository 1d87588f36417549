-- Cost claimed from one carrier and posted against another.
-- uses: reconciled_claims
SELECT carrier, posted_carrier, count(*) AS line_count, count(DISTINCT folio) AS folio_count,
       count(DISTINCT ledger_ref) AS reference_count, sum(cost)::DECIMAL(28, 2) AS cost
FROM (SELECT *, (SELECT arg_max(r.carrier, rule_number) FROM carrier_rules r
                 WHERE regexp_matches(lower(ledger_carrier), pattern)) AS posted_carrier
      FROM reconciled_claims WHERE is_found)
WHERE carrier <> posted_carrier
GROUP BY ALL
