WITH rows_ AS (
    SELECT 'IN' AS feed, year, month, day FROM in_topups
    UNION ALL
    SELECT 'ZEBRA' AS feed, year, month, day FROM zebra_topups
),
marked AS (
    SELECT feed,
        CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]+') AND regexp_full_match(trim(month), '[+-]?[0-9]+')
             THEN lpad(CAST(CAST(trim(year) AS INTEGER) AS VARCHAR), 4, '0') || lpad(CAST(CAST(trim(month) AS INTEGER) AS VARCHAR), 2, '0')
        END AS stored_month,
        CASE WHEN regexp_full_match(day, '[0-9]{8}') AND try_strptime(day, '%Y%m%d') IS NOT NULL
             THEN substr(day, 1, 6) END AS day_month
    FROM rows_
)
SELECT feed, stored_month, day_month, CAST(count(*) AS BIGINT) AS rows
FROM marked
WHERE stored_month IS NULL OR day_month IS NULL OR stored_month <> day_month
GROUP BY feed, stored_month, day_month
