-- Ledger rows with amount and date converted, and the reference without hyphens.
SELECT * REPLACE (
    replace(ledger_ref, '-', '') AS ledger_ref,
    CASE WHEN regexp_full_match(amount, '-?[0-9]{1,15}([.][0-9]+)?')
         THEN TRY_CAST(amount AS DECIMAL(18, 2)) END AS amount,
    CASE WHEN posted_at >= '1900' AND length(posted_at) IN (10, 19)
          AND starts_with(strftime(TRY_CAST(posted_at AS TIMESTAMP), '%Y-%m-%d %H:%M:%S'), posted_at)
         THEN TRY_CAST(posted_at AS TIMESTAMP) END AS posted_at)
FROM ledger_postings
