/*detail_multi*/,
summary_corrected AS (
    SELECT type_recharge,
           CAST(count(*) FILTER (WHERE source_in_zebra = 'IN') - count(*) FILTER (WHERE source_in_zebra = 'ZEBRA') AS BIGINT) AS ecart_cnt,
           CAST(coalesce(sum(montant) FILTER (WHERE source_in_zebra = 'IN'), 0) - coalesce(sum(montant) FILTER (WHERE source_in_zebra = 'ZEBRA'), 0) AS DOUBLE) AS ecart_mnt,
           CAST(count(*) FILTER (WHERE source_in_zebra = 'IN') AS BIGINT) AS in_cnt,
           CAST(coalesce(sum(montant) FILTER (WHERE source_in_zebra = 'IN'), 0) AS DOUBLE) AS in_mnt,
           CAST(count(*) FILTER (WHERE source_in_zebra = 'ZEBRA') AS BIGINT) AS ze_cnt,
           CAST(coalesce(sum(montant) FILTER (WHERE source_in_zebra = 'ZEBRA'), 0) AS DOUBLE) AS ze_mnt,
           year, month, day
    FROM detail_multi
    GROUP BY year, month, day, type_recharge
)
