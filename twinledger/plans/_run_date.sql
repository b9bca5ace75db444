run_date AS (
    SELECT CAST(max(CAST(try_strptime(day, '%Y%m%d') AS DATE)) FILTER (WHERE regexp_full_match(day, '[0-9]{8}')) + INTERVAL 1 DAY AS DATE) AS d
    FROM in_topups
),
prev_month AS (
    SELECT year(date_trunc('month', d) - INTERVAL 1 MONTH) AS py, month(date_trunc('month', d) - INTERVAL 1 MONTH) AS pm,
           strftime(date_trunc('month', d) - INTERVAL 1 MONTH, '%Y%m') AS period
    FROM run_date
)
