-- Both conformed feeds with the load month of each row.
conformed_loads AS (
    SELECT 'IN' AS side, i.msisdn AS numero,
           (SELECT r.label FROM topup_types r
             WHERE r.in_canal = i.canal_recharge
               AND (r.in_channels IS NULL OR coalesce(list_contains(r.in_channels, i.channel_name), false))
             ORDER BY r.rule_no LIMIT 1) AS type_recharge,
           i.formule, CAST(i.montant AS DOUBLE) AS montant, i.day, i.load_month
    FROM loaded_in i
    WHERE i.canal_recharge = 'Ca Seddo'
       OR EXISTS (SELECT 1 FROM topup_types r
                   WHERE r.in_canal = i.canal_recharge
                     AND (r.in_channels IS NULL OR coalesce(list_contains(r.in_channels, i.channel_name), false)))
    UNION ALL
    SELECT 'ZEBRA', z.msisdn, c.label, regexp_replace(z.formule, '^(HYBRIDE-|POSTPAID-|PREPAID-)', ''),
           z.montant_recharge, z.day, z.load_month
    FROM loaded_zebra z
    JOIN (SELECT zebra_code, arg_min(label, rule_no) AS label FROM topup_types GROUP BY zebra_code) c
      ON z.type_recharge = c.zebra_code
)
