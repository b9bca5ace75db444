WITH /*copy_counts*/,
g AS (
    SELECT year, month, day, type_recharge,
           CAST(count(*) FILTER (WHERE l > 0 AND r = 0) AS BIGINT) AS in_unmatched,
           CAST(count(*) FILTER (WHERE r > 0 AND l = 0) AS BIGINT) AS ze_unmatched,
           CAST(sum(l) AS BIGINT) AS in_cnt, CAST(sum(r) AS BIGINT) AS ze_cnt
    FROM copy_counts GROUP BY year, month, day, type_recharge
)
SELECT *, (in_unmatched + ze_unmatched) / (in_cnt + ze_cnt) AS unmatched_share
FROM g
WHERE in_cnt + ze_cnt > 0 AND (in_unmatched + ze_unmatched) / (in_cnt + ze_cnt) > 0.05
