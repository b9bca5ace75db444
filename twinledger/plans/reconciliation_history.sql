WITH /*runs*/,
sides AS (
    SELECT run_month, year, month, day, type_recharge, source_in_zebra, count(*) AS n, sum(montant) AS amount
    FROM run_details GROUP BY ALL
),
summaries AS (
    SELECT run_month, count(*) AS summary_rows FROM (
        SELECT DISTINCT run_month, year, month, day, type_recharge,
               CASE WHEN year IS NULL OR month IS NULL OR day IS NULL OR type_recharge IS NULL THEN source_in_zebra END
        FROM sides)
    GROUP BY run_month
),
totals AS (
    SELECT run_month, sum(n) AS detail_rows, sum(CASE source_in_zebra WHEN 'IN' THEN n ELSE -n END) AS net_cnt,
           coalesce(sum(amount) FILTER (source_in_zebra = 'IN'), 0) - coalesce(sum(amount) FILTER (source_in_zebra = 'ZEBRA'), 0) AS net_mnt
    FROM sides GROUP BY run_month
)
SELECT run_month, CAST(coalesce(detail_rows, 0) AS BIGINT) AS detail_rows, coalesce(summary_rows, 0) AS summary_rows,
       CAST(coalesce(net_cnt, 0) AS BIGINT) AS net_cnt, CAST(coalesce(net_mnt, 0) AS DOUBLE) AS net_mnt
FROM runs LEFT JOIN totals USING (run_month) LEFT JOIN summaries USING (run_month)
