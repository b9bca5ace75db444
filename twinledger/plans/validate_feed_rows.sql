WITH in_kept AS (
    SELECT i.msisdn, i.day, CAST(i.montant AS DOUBLE) AS amount,
        (SELECT r.label FROM topup_types r
          WHERE r.in_canal = i.canal_recharge
            AND (r.in_channels IS NULL OR coalesce(list_contains(r.in_channels, i.channel_name), false))
          ORDER BY r.rule_no LIMIT 1) AS label
    FROM in_topups i
    WHERE i.canal_recharge = 'Ca Seddo'
       OR EXISTS (SELECT 1 FROM topup_types r WHERE r.in_canal = i.canal_recharge
                     AND (r.in_channels IS NULL OR coalesce(list_contains(r.in_channels, i.channel_name), false)))
),
ze_kept AS (
    SELECT z.msisdn, z.day, z.montant_recharge AS amount
    FROM zebra_topups z WHERE z.type_recharge IN (SELECT zebra_code FROM topup_types)
),
kept AS (
    SELECT 'IN' AS feed, msisdn, day, amount, label IS NULL AS untyped FROM in_kept
    UNION ALL
    SELECT 'ZEBRA' AS feed, msisdn, day, amount, false AS untyped FROM ze_kept
)
SELECT feed, 'null_number' AS reason, msisdn, day, amount FROM kept WHERE msisdn IS NULL
UNION ALL
SELECT feed, 'bad_day' AS reason, msisdn, day, amount FROM kept
WHERE NOT coalesce(regexp_full_match(day, '[0-9]{8}') AND try_strptime(day, '%Y%m%d') IS NOT NULL, false)
UNION ALL
SELECT feed, 'null_amount' AS reason, msisdn, day, amount FROM kept WHERE amount IS NULL
UNION ALL
SELECT feed, 'no_type' AS reason, msisdn, day, amount FROM kept WHERE untyped
