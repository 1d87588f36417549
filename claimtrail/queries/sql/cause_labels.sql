-- The folios that the cause model scores, with the answer that it aims at.
-- uses: typed_writeoffs
SELECT folio, bool_or(cause = 'Recobro a transportadora') AS is_carrier
FROM typed_writeoffs
WHERE folio IS NOT NULL
GROUP BY folio
HAVING min(registered_at) >= TIMESTAMP '2022-08-01'
    OR (min(registered_at) IS NOT NULL AND is_carrier IS NULL)
