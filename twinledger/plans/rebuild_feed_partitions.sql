WITH stored AS (
    SELECT 'IN' AS feed, nullif(substr(day, 1, 4), '') AS year, nullif(substr(day, 5, 2), '') AS month, nullif(day, '') AS day,
           CAST(montant AS DOUBLE) AS amount, nullif(year, '') AS load_year, nullif(month, '') AS load_month
    FROM in_topups
    UNION ALL
    SELECT 'ZEBRA', nullif(substr(day, 1, 4), ''), nullif(substr(day, 5, 2), ''), nullif(day, ''), montant_recharge, nullif(year, ''), nullif(month, '')
    FROM zebra_topups
)
SELECT feed, year, month, day, count(*) AS rows, sum(amount) AS amount,
       count(*) FILTER (year IS DISTINCT FROM load_year OR lpad(month, 2, '0') IS DISTINCT FROM lpad(load_month, 2, '0')) AS moved
FROM stored GROUP BY feed, year, month, day
