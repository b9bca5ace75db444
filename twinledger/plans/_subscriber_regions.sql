-- Input rows of IN with the cleaned number, and the region that most rows of a number have.
numbered AS (
    SELECT *, CASE WHEN length(digits) = 10 THEN '221' || digits ELSE nullif(digits, '') END AS number
    FROM (SELECT *, regexp_replace(msisdn, '[^0-9]', '', 'g') AS digits FROM in_topups)
),
regions AS (
    SELECT number, arg_min(region, (-n, region)) AS region
    FROM (SELECT number, region, count(*) AS n FROM numbered WHERE number IS NOT NULL AND region IS NOT NULL GROUP BY ALL)
    GROUP BY number
)
