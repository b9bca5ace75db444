WITH /*summary*/
SELECT year, month, type_recharge, CAST(count(*) AS BIGINT) AS days,
       CAST(sum(ecart_cnt) AS BIGINT) AS ecart_cnt, CAST(sum(ecart_mnt) AS DOUBLE) AS ecart_mnt,
       CAST(sum(in_cnt) AS BIGINT) AS in_cnt, CAST(sum(in_mnt) AS DOUBLE) AS in_mnt,
       CAST(sum(ze_cnt) AS BIGINT) AS ze_cnt, CAST(sum(ze_mnt) AS DOUBLE) AS ze_mnt
FROM summary
GROUP BY year, month, type_recharge
ORDER BY year NULLS FIRST, month NULLS FIRST, type_recharge NULLS FIRST
