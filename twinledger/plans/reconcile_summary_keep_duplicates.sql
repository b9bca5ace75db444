WITH /*detail_multi*/,
in_groups AS (
    SELECT year, month, day, type_recharge, count(*) AS in_cnt, sum(montant) AS in_mnt
    FROM detail_multi WHERE source_in_zebra = 'IN' GROUP BY year, month, day, type_recharge
),
ze_groups AS (
    SELECT year, month, day, type_recharge, count(*) AS ze_cnt, sum(montant) AS ze_mnt
    FROM detail_multi WHERE source_in_zebra = 'ZEBRA' GROUP BY year, month, day, type_recharge
)
SELECT coalesce(i.type_recharge, z.type_recharge) AS type_recharge,
       CAST(coalesce(i.in_cnt - z.ze_cnt, 0) AS BIGINT) AS ecart_cnt,
       CAST(coalesce(i.in_mnt - z.ze_mnt, 0) AS DOUBLE) AS ecart_mnt,
       CAST(coalesce(i.in_cnt, 0) AS BIGINT) AS in_cnt, CAST(coalesce(i.in_mnt, 0) AS DOUBLE) AS in_mnt,
       CAST(coalesce(z.ze_cnt, 0) AS BIGINT) AS ze_cnt, CAST(coalesce(z.ze_mnt, 0) AS DOUBLE) AS ze_mnt,
       coalesce(i.year, z.year) AS year, coalesce(i.month, z.month) AS month, coalesce(i.day, z.day) AS day
FROM in_groups i FULL OUTER JOIN ze_groups z
  ON i.year = z.year AND i.month = z.month AND i.day = z.day AND i.type_recharge = z.type_recharge
ORDER BY year NULLS FIRST, month NULLS FIRST, day NULLS FIRST, type_recharge NULLS FIRST
