-- The write-off lines that are claims, with all columns and their carrier.
-- uses: typed_writeoffs, classify_carriers
SELECT w.*, c.carrier
FROM typed_writeoffs w LEFT JOIN classify_carriers c ON lower(w.destination) = c.destination
WHERE type_code = '4' AND state_code = '2' AND cause = 'Recobro a transportadora'
  AND reserved_at >= TIMESTAMP '2022-01-01'
