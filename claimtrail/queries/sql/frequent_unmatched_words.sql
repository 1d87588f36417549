-- Words that make up at least 1% of those in claim destinations without a carrier.
-- uses: claim_lines
SELECT word, count(*) AS count_estimate
FROM (SELECT unnest(regexp_extract_all(lower(destination), '\pL{4,}')) AS word
      FROM claim_lines WHERE carrier IS NULL)
GROUP BY word
QUALIFY 100 * count(*) >= sum(count(*)) OVER ()
