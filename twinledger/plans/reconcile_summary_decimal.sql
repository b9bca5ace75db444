WITH in_rules AS (
    SELECT rule_no, label, in_canal, in_channels FROM topup_types
),
in_conformed AS (
    SELECT i.msisdn AS numero,
        (SELECT r.label FROM in_rules r
          WHERE r.in_canal = i.canal_recharge
            AND (r.in_channels IS NULL OR coalesce(list_contains(r.in_channels, i.channel_name), false))
          ORDER BY r.rule_no LIMIT 1) AS type_recharge,
        i.formule, CAST(i.montant AS DECIMAL(38,2)) AS montant,
        substr(i.day, 1, 4) AS year, substr(i.day, 5, 2) AS month, i.day
    FROM in_topups i
    WHERE i.canal_recharge = 'Ca Seddo'
       OR EXISTS (SELECT 1 FROM in_rules r WHERE r.in_canal = i.canal_recharge
                     AND (r.in_channels IS NULL OR coalesce(list_contains(r.in_channels, i.channel_name), false)))
),
zebra_codes AS (
    SELECT zebra_code, arg_min(label, rule_no) AS label FROM topup_types GROUP BY zebra_code
),
zebra_conformed AS (
    SELECT z.msisdn AS numero, c.label AS type_recharge,
        regexp_replace(z.formule, '^(HYBRIDE-|POSTPAID-|PREPAID-)', '') AS formule,
        CAST(z.montant_recharge AS DECIMAL(38,2)) AS montant,
        substr(z.day, 1, 4) AS year, substr(z.day, 5, 2) AS month, z.day
    FROM zebra_topups z JOIN zebra_codes c ON z.type_recharge = c.zebra_code
),
detail AS (
    SELECT *, 'IN' AS source_in_zebra FROM (SELECT * FROM in_conformed EXCEPT SELECT * FROM zebra_conformed)
    UNION ALL
    SELECT *, 'ZEBRA' AS source_in_zebra FROM (SELECT * FROM zebra_conformed EXCEPT SELECT * FROM in_conformed)
),
in_groups AS (
    SELECT year, month, day, type_recharge, count(*) AS in_cnt, sum(montant) AS in_mnt
    FROM detail WHERE source_in_zebra = 'IN' GROUP BY year, month, day, type_recharge
),
ze_groups AS (
    SELECT year, month, day, type_recharge, count(*) AS ze_cnt, sum(montant) AS ze_mnt
    FROM detail WHERE source_in_zebra = 'ZEBRA' GROUP BY year, month, day, type_recharge
)
SELECT coalesce(i.type_recharge, z.type_recharge) AS type_recharge,
       CAST(coalesce(i.in_cnt - z.ze_cnt, 0) AS BIGINT) AS ecart_cnt,
       CAST(coalesce(i.in_mnt - z.ze_mnt, 0) AS DECIMAL(38,2)) AS ecart_mnt,
       CAST(coalesce(i.in_cnt, 0) AS BIGINT) AS in_cnt, CAST(coalesce(i.in_mnt, 0) AS DECIMAL(38,2)) AS in_mnt,
       CAST(coalesce(z.ze_cnt, 0) AS BIGINT) AS ze_cnt, CAST(coalesce(z.ze_mnt, 0) AS DECIMAL(38,2)) AS ze_mnt,
       coalesce(i.year, z.year) AS year, coalesce(i.month, z.month) AS month, coalesce(i.day, z.day) AS day
FROM in_groups i FULL OUTER JOIN ze_groups z
  ON i.year = z.year AND i.month = z.month AND i.day = z.day AND i.type_recharge = z.type_recharge
ORDER BY year NULLS FIRST, month NULLS FIRST, day NULLS FIRST, type_recharge NULLS FIRST
