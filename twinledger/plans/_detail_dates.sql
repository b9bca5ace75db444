/*detail*/,
dated AS (
    SELECT *, CASE WHEN regexp_full_match(day, '[0-9]{8}') THEN CAST(try_strptime(day, '%Y%m%d') AS DATE) END AS dt
    FROM detail
)
