-- Each amount shared among its folios by largest remainder.
-- uses: reconciled_claims
WITH folios AS (
    SELECT folio, ledger_ref, sum(cost)::DECIMAL(28, 2) AS cost, amount,
           (abs(amount)::DECIMAL(28, 2) * 100)::HUGEINT AS cents, (sum(cost) * 100)::HUGEINT AS weight
    FROM reconciled_claims
    WHERE is_found AND folio IS NOT NULL
    GROUP BY folio, ledger_ref, amount
    HAVING sum(cost) > 0),
floors AS (
    SELECT *, cents * weight // sum(weight) OVER (PARTITION BY ledger_ref) AS portion,
           cents * weight % sum(weight) OVER (PARTITION BY ledger_ref) AS rest
    FROM folios),
shares AS (
    SELECT *, sign(amount) * (portion + (
               row_number() OVER (PARTITION BY ledger_ref ORDER BY rest DESC, folio)
               <= cents - sum(portion) OVER (PARTITION BY ledger_ref))::INTEGER) * 0.01 AS allocated
    FROM floors)
SELECT folio, ledger_ref, cost, amount, allocated::DECIMAL(18, 2) AS allocated,
       (cost - allocated)::DECIMAL(28, 2) AS shortfall
FROM shares
