-- The two feeds in the conformed seven-column shape, copies kept.
in_rules AS (
    SELECT rule_no, label, in_canal, in_channels FROM topup_types
),
in_conformed AS (
    SELECT
        i.msisdn AS numero,
        (SELECT r.label FROM in_rules r
          WHERE r.in_canal = i.canal_recharge
            AND (r.in_channels IS NULL OR coalesce(list_contains(r.in_channels, i.channel_name), false))
          ORDER BY r.rule_no LIMIT 1) AS type_recharge,
        i.formule,
        CAST(i.montant AS DOUBLE) AS montant,
        substr(i.day, 1, 4) AS year,
        substr(i.day, 5, 2) AS month,
        i.day
    FROM in_topups i
    WHERE i.canal_recharge = 'Ca Seddo'
       OR EXISTS (SELECT 1 FROM in_rules r
                   WHERE r.in_canal = i.canal_recharge
                     AND (r.in_channels IS NULL OR coalesce(list_contains(r.in_channels, i.channel_name), false)))
),
zebra_codes AS (
    SELECT zebra_code, arg_min(label, rule_no) AS label FROM topup_types GROUP BY zebra_code
),
zebra_conformed AS (
    SELECT
        z.msisdn AS numero,
        c.label AS type_recharge,
        regexp_replace(z.formule, '^(HYBRIDE-|POSTPAID-|PREPAID-)', '') AS formule,
        z.montant_recharge AS montant,
        substr(z.day, 1, 4) AS year,
        substr(z.day, 5, 2) AS month,
        z.day
    FROM zebra_topups z JOIN zebra_codes c ON z.type_recharge = c.zebra_code
)
