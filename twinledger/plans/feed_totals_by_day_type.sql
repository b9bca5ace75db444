WITH /*conformed*/,
i AS (SELECT year, month, day, type_recharge, count(*) AS in_cnt, coalesce(sum(montant), 0) AS in_mnt
      FROM in_conformed GROUP BY ALL),
z AS (SELECT year, month, day, type_recharge, count(*) AS ze_cnt, coalesce(sum(montant), 0) AS ze_mnt
      FROM zebra_conformed GROUP BY ALL)
SELECT coalesce(i.year, z.year) AS year, coalesce(i.month, z.month) AS month, coalesce(i.day, z.day) AS day,
       coalesce(i.type_recharge, z.type_recharge) AS type_recharge,
       CAST(coalesce(in_cnt, 0) AS BIGINT) AS in_cnt, CAST(coalesce(in_mnt, 0) AS DOUBLE) AS in_mnt,
       CAST(coalesce(ze_cnt, 0) AS BIGINT) AS ze_cnt, CAST(coalesce(ze_mnt, 0) AS DOUBLE) AS ze_mnt,
       CAST(coalesce(in_cnt, 0) - coalesce(ze_cnt, 0) AS BIGINT) AS gap_cnt,
       CAST(coalesce(in_mnt, 0) - coalesce(ze_mnt, 0) AS DOUBLE) AS gap_mnt
FROM i FULL OUTER JOIN z
  ON i.year IS NOT DISTINCT FROM z.year AND i.month IS NOT DISTINCT FROM z.month
 AND i.day IS NOT DISTINCT FROM z.day AND i.type_recharge IS NOT DISTINCT FROM z.type_recharge
