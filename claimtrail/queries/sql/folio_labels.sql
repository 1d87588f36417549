-- For each claimed folio, the answers that the carrier, recovery and delay models aim at.
-- uses: reconciled_claims
WITH folios AS (
    SELECT folio, min(reserved_on) AS reserved_on, (max(recovered_on) - min(reserved_on))::INTEGER AS days
    FROM reconciled_claims
    WHERE folio IS NOT NULL
    GROUP BY folio),
sheet AS (
    SELECT folio, first(carrier_name ORDER BY source_file, source_row) AS name
    FROM tracking_rows
    GROUP BY folio)
SELECT folio, reserved_on,
       nullif(upper(regexp_replace(name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), '')
           AS actual_carrier,
       coalesce(days <= 90, false) AS recovered,
       CASE WHEN days BETWEEN 0 AND 365 THEN days END AS actual_days
FROM folios LEFT JOIN sheet USING (folio)
