WITH rows_ AS (
    SELECT 'IN' AS feed, msisdn FROM in_topups
    UNION ALL
    SELECT 'ZEBRA' AS feed, msisdn FROM zebra_topups
),
totals AS (SELECT feed, count(*) AS n FROM rows_ GROUP BY feed),
per AS (SELECT feed, msisdn, count(*) AS rows FROM rows_ WHERE msisdn IS NOT NULL GROUP BY feed, msisdn)
SELECT p.feed, p.msisdn, CAST(p.rows AS BIGINT) AS rows, p.rows / t.n AS share
FROM per p JOIN totals t USING (feed)
WHERE p.rows / t.n >= 0.01
