/*detail*/,
side_totals AS (
    SELECT coalesce(i.year, z.year) AS year, coalesce(i.month, z.month) AS month, coalesce(i.day, z.day) AS day,
           coalesce(i.type_recharge, z.type_recharge) AS type_recharge,
           CAST(i.in_cnt AS BIGINT) AS in_cnt, i.in_mnt, CAST(z.ze_cnt AS BIGINT) AS ze_cnt, z.ze_mnt
    FROM (SELECT year, month, day, type_recharge, count(*) AS in_cnt, sum(montant) AS in_mnt
          FROM detail WHERE source_in_zebra = 'IN' GROUP BY ALL) i
    FULL OUTER JOIN (SELECT year, month, day, type_recharge, count(*) AS ze_cnt, sum(montant) AS ze_mnt
          FROM detail WHERE source_in_zebra = 'ZEBRA' GROUP BY ALL) z
      ON i.year = z.year AND i.month = z.month AND i.day = z.day AND i.type_recharge = z.type_recharge
)
