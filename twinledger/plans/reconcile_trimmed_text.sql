WITH rules AS (
    SELECT rule_no, label,
           lower(regexp_replace(replace(in_canal, chr(160), ' '), '^\s+|\s+$', '', 'g')) AS canal,
           CASE WHEN in_channels IS NOT NULL THEN
               list_transform(in_channels, lambda c: lower(regexp_replace(replace(c, chr(160), ' '), '^\s+|\s+$', '', 'g')))
           END AS channels,
           lower(regexp_replace(replace(zebra_code, chr(160), ' '), '^\s+|\s+$', '', 'g')) AS code
    FROM topup_types
),
in_clean AS (
    SELECT *,
           lower(regexp_replace(replace(canal_recharge, chr(160), ' '), '^\s+|\s+$', '', 'g')) AS f_canal,
           lower(regexp_replace(replace(channel_name, chr(160), ' '), '^\s+|\s+$', '', 'g')) AS f_channel
    FROM in_topups
),
in_conformed AS (
    SELECT
        CASE WHEN length(regexp_replace(msisdn, '[^0-9]', '', 'g')) = 10
             THEN '221' || regexp_replace(msisdn, '[^0-9]', '', 'g')
             ELSE regexp_replace(msisdn, '[^0-9]', '', 'g') END AS numero,
        (SELECT r.label FROM rules r
          WHERE r.canal = i.f_canal AND (r.channels IS NULL OR coalesce(list_contains(r.channels, i.f_channel), false))
          ORDER BY r.rule_no LIMIT 1) AS type_recharge,
        upper(regexp_replace(replace(formule, chr(160), ' '), '^\s+|\s+$', '', 'g')) AS formule,
        CAST(montant AS DOUBLE) AS montant,
        substr(regexp_replace(replace(day, chr(160), ' '), '^\s+|\s+$', '', 'g'), 1, 4) AS year, substr(regexp_replace(replace(day, chr(160), ' '), '^\s+|\s+$', '', 'g'), 5, 2) AS month,
        regexp_replace(replace(day, chr(160), ' '), '^\s+|\s+$', '', 'g') AS day
    FROM in_clean i
    WHERE i.f_canal = 'ca seddo'
       OR EXISTS (SELECT 1 FROM rules r
                   WHERE r.canal = i.f_canal AND (r.channels IS NULL OR coalesce(list_contains(r.channels, i.f_channel), false)))
),
codes AS (SELECT code, arg_min(label, rule_no) AS label FROM rules GROUP BY code),
zebra_conformed AS (
    SELECT
        CASE WHEN length(regexp_replace(msisdn, '[^0-9]', '', 'g')) = 10
             THEN '221' || regexp_replace(msisdn, '[^0-9]', '', 'g')
             ELSE regexp_replace(msisdn, '[^0-9]', '', 'g') END AS numero,
        c.label AS type_recharge,
        upper(regexp_replace(
            regexp_replace(regexp_replace(replace(z.formule, chr(160), ' '), '^\s+|\s+$', '', 'g'),
                           '(?i)^(HYBRIDE\s*-\s*|POSTPAID\s*-\s*|PREPAID\s*-\s*)', ''),
            '^\s+|\s+$', '', 'g')) AS formule,
        z.montant_recharge AS montant,
        substr(regexp_replace(replace(z.day, chr(160), ' '), '^\s+|\s+$', '', 'g'), 1, 4) AS year, substr(regexp_replace(replace(z.day, chr(160), ' '), '^\s+|\s+$', '', 'g'), 5, 2) AS month,
        regexp_replace(replace(z.day, chr(160), ' '), '^\s+|\s+$', '', 'g') AS day
    FROM zebra_topups z
    JOIN codes c ON lower(regexp_replace(replace(z.type_recharge, chr(160), ' '), '^\s+|\s+$', '', 'g')) = c.code
)
SELECT numero, type_recharge, formule, montant, 'IN' AS source_in_zebra, year, month, day
FROM (SELECT * FROM in_conformed EXCEPT SELECT * FROM zebra_conformed)
UNION ALL
SELECT numero, type_recharge, formule, montant, 'ZEBRA' AS source_in_zebra, year, month, day
FROM (SELECT * FROM zebra_conformed EXCEPT SELECT * FROM in_conformed)
