WITH in_pairs AS (
    SELECT DISTINCT msisdn, formule, CAST(montant AS DOUBLE) AS amount, day, canal_recharge, channel_name FROM in_topups
    WHERE msisdn IS NOT NULL AND formule IS NOT NULL AND montant IS NOT NULL AND day IS NOT NULL
),
ze_codes AS (
    SELECT DISTINCT msisdn, regexp_replace(formule, '^(HYBRIDE-|POSTPAID-|PREPAID-)', '') AS formule, montant_recharge AS amount, day, type_recharge AS zebra_code
    FROM zebra_topups WHERE msisdn IS NOT NULL AND formule IS NOT NULL AND montant_recharge IS NOT NULL AND day IS NOT NULL
),
per_code AS (
    SELECT canal_recharge, channel_name, zebra_code, count(*) AS topups
    FROM in_pairs JOIN ze_codes USING (msisdn, formule, amount, day) GROUP BY ALL
),
per_channel AS (
    SELECT canal_recharge, channel_name, count(*) AS shared_topups
    FROM in_pairs SEMI JOIN ze_codes USING (msisdn, formule, amount, day) GROUP BY ALL
)
SELECT p.canal_recharge, p.channel_name, p.zebra_code, topups, shared_topups, topups / shared_topups AS share,
       (SELECT r.label FROM topup_types r
         WHERE r.in_canal = p.canal_recharge AND (r.in_channels IS NULL OR coalesce(list_contains(r.in_channels, p.channel_name), false))
         ORDER BY r.rule_no LIMIT 1) AS in_label,
       (SELECT arg_min(r.label, r.rule_no) FROM topup_types r WHERE r.zebra_code = p.zebra_code) AS zebra_label
FROM per_code p JOIN per_channel c
  ON p.canal_recharge IS NOT DISTINCT FROM c.canal_recharge AND p.channel_name IS NOT DISTINCT FROM c.channel_name
