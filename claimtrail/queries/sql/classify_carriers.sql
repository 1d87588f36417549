-- The carrier of each distinct lower-cased destination.
-- uses: carrier_rules
SELECT destination,
       (SELECT arg_max(carrier, rule_number) FROM carrier_rules
        WHERE regexp_matches(destination, pattern)) AS carrier,
       line_count
FROM (SELECT lower(destination) AS destination, count(*) AS line_count FROM writeoff_lines GROUP BY 1)
