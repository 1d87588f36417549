-- Products of claimed folios whose total in the sheet differs from the total written off.
-- uses: claim_lines
WITH billed AS (
    SELECT folio, sku, list(TRY_CAST(tracked_cost AS DECIMAL(18, 2))) AS bills
    FROM tracking_rows
    WHERE sku IS NOT NULL AND regexp_full_match(tracked_cost, '-?[0-9]{1,15}([.][0-9]+)?')
      AND folio IN (SELECT folio FROM claim_lines)
    GROUP BY ALL),
compared AS (
    SELECT *, len(bills) AS row_count, coalesce(len(costs), 0) AS line_count,
           list_sum(bills)::DECIMAL(28, 2) AS tracked_cost,
           coalesce(list_sum(costs), 0)::DECIMAL(28, 2) AS claim_cost
    FROM billed
    LEFT JOIN (SELECT folio, sku, list(cost) AS costs FROM claim_lines GROUP BY ALL) USING (folio, sku))
SELECT folio, sku, row_count, line_count, tracked_cost, claim_cost,
       (tracked_cost - claim_cost)::DECIMAL(28, 2) AS difference,
       CASE WHEN costs IS NULL THEN 'not_on_folio'
            WHEN list_bool_and([len([x FOR x IN bills IF x = b]) <= len([x FOR x IN costs IF x = b])
                                FOR b IN bills]) THEN 'line_not_billed'
            WHEN list_has_all(list_append(costs, claim_cost), bills) THEN 'billed_again'
            WHEN tracked_cost > claim_cost THEN 'sheet_higher' ELSE 'sheet_lower' END AS finding
FROM compared
WHERE tracked_cost <> claim_cost OR costs IS NULL
