WITH /*summary*/
SELECT type_recharge, CAST(ecart_cnt AS BIGINT) AS ecart_cnt, CAST(ecart_mnt AS DOUBLE) AS ecart_mnt,
       CAST(in_cnt AS BIGINT) AS in_cnt, CAST(in_mnt AS DOUBLE) AS in_mnt,
       CAST(ze_cnt AS BIGINT) AS ze_cnt, CAST(ze_mnt AS DOUBLE) AS ze_mnt, year, month, day
FROM summary
ORDER BY year NULLS FIRST, month NULLS FIRST, day NULLS FIRST, type_recharge NULLS FIRST
