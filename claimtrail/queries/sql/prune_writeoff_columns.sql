-- The fill of each write-off column, and what becomes of it.
SELECT column_name, filled_count,
       CASE WHEN column_name IN (
                'notes', 'operator_code', 'form_number', 'margin_flag', 'state_name', 'sent_by', 'sent_at',
                'voided_by', 'voided_at', 'type_name', 'cost_centre', 'sku', 'location_id',
                'location_name', 'category_id', 'category_name', 'location_group', 'unit_cost',
                'brand_id', 'registered_by', 'reserved_by') THEN 'unused'
            WHEN filled_count = 0 THEN 'empty' ELSE 'kept' END AS outcome
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM writeoff_lines)
      ON COLUMNS(*) INTO NAME column_name VALUE filled_count)
