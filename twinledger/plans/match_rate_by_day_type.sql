WITH /*copy_counts*/
SELECT year, month, day, type_recharge,
       CAST(count(*) FILTER (WHERE l > 0) AS BIGINT) AS in_rows,
       CAST(count(*) FILTER (WHERE r > 0) AS BIGINT) AS ze_rows,
       CAST(count(*) FILTER (WHERE l > 0 AND r > 0) AS BIGINT) AS matched,
       CASE WHEN count(*) FILTER (WHERE l > 0) > 0
            THEN count(*) FILTER (WHERE l > 0 AND r > 0) / count(*) FILTER (WHERE l > 0) END AS in_rate,
       CASE WHEN count(*) FILTER (WHERE r > 0) > 0
            THEN count(*) FILTER (WHERE l > 0 AND r > 0) / count(*) FILTER (WHERE r > 0) END AS ze_rate
FROM copy_counts
GROUP BY year, month, day, type_recharge
