WITH /*detail*/,
per_day AS (
    SELECT type_recharge, CAST(try_strptime(day, '%Y%m%d') AS DATE) AS d, count(*) AS n
    FROM detail
    WHERE regexp_full_match(day, '[0-9]{8}') AND try_strptime(day, '%Y%m%d') IS NOT NULL
    GROUP BY type_recharge, d
),
runs AS (
    SELECT *, d - CAST(row_number() OVER (PARTITION BY type_recharge ORDER BY d) AS INTEGER) AS grp FROM per_day
)
SELECT type_recharge, strftime(min(d), '%Y%m%d') AS first_day, strftime(max(d), '%Y%m%d') AS last_day,
       CAST(count(*) AS INTEGER) AS days, CAST(sum(n) AS BIGINT) AS rows
FROM runs GROUP BY type_recharge, grp
