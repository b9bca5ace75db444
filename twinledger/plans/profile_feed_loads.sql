WITH /*loaded*/,
cells AS (
    SELECT 'IN' AS feed, load_month, column_name, value
    FROM (SELECT load_month, COLUMNS(* EXCLUDE (load_month, year, month))::VARCHAR FROM loaded_in)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (load_month))))
    UNION ALL
    SELECT 'ZEBRA', load_month, column_name, value
    FROM (SELECT load_month, COLUMNS(* EXCLUDE (load_month, year, month))::VARCHAR FROM loaded_zebra)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (load_month))))
),
firsts AS (
    SELECT feed, column_name, min(load_month) AS load_month, value FROM cells
    WHERE value IS NOT NULL AND load_month IS NOT NULL GROUP BY feed, column_name, value
),
new_ones AS (SELECT feed, load_month, column_name, count(*) AS n FROM firsts GROUP BY ALL)
SELECT c.feed, c.load_month, c.column_name, count(*) AS rows, count(*) - count(value) AS nulls,
       count(DISTINCT value) AS distinct_values, CASE WHEN c.load_month IS NOT NULL THEN coalesce(any_value(n), 0) END AS new_values
FROM cells c LEFT JOIN new_ones USING (feed, load_month, column_name)
GROUP BY c.feed, c.load_month, c.column_name
