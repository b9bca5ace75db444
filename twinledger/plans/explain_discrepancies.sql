WITH /*detail*/,
dropped AS (
    SELECT 'IN' AS side, i.msisdn AS numero, i.formule, CAST(i.montant AS DOUBLE) AS montant, i.day
    FROM in_topups i
    WHERE coalesce(i.canal_recharge, '') <> 'Ca Seddo'
      AND NOT EXISTS (SELECT 1 FROM topup_types r WHERE r.in_canal = i.canal_recharge
                       AND (r.in_channels IS NULL OR coalesce(list_contains(r.in_channels, i.channel_name), false)))
    UNION ALL
    SELECT 'ZEBRA', msisdn, regexp_replace(formule, '^(HYBRIDE-|POSTPAID-|PREPAID-)', ''), montant_recharge, day
    FROM zebra_topups WHERE type_recharge IS NULL OR type_recharge NOT IN (SELECT zebra_code FROM topup_types)
),
numbered AS (
    SELECT *, CASE WHEN length(digits) = 10 THEN '221' || digits ELSE nullif(digits, '') END AS number,
           CASE WHEN regexp_full_match(day, '[0-9]{8}') THEN CAST(try_strptime(day, '%Y%m%d') AS DATE) END AS date
    FROM (SELECT *, regexp_replace(numero, '[^0-9]', '', 'g') AS digits FROM detail)
),
pairs AS (
    SELECT d.*, o.numero = d.numero AS same_number, o.number = d.number AS alike_number,
           o.type_recharge IS NOT DISTINCT FROM d.type_recharge AS same_type, o.formule IS NOT DISTINCT FROM d.formule AS same_plan,
           o.montant IS NOT DISTINCT FROM d.montant AS same_amount, o.day IS NOT DISTINCT FROM d.day AS same_day,
           abs(o.date - d.date) = 1 AS next_day
    FROM numbered d LEFT JOIN numbered o ON o.number = d.number AND o.source_in_zebra <> d.source_in_zebra
),
causes AS (
    SELECT numero, type_recharge, formule, montant, source_in_zebra, year, month, day,
           coalesce(bool_or(alike_number AND same_type AND same_plan AND same_amount AND same_day), false) AS by_number,
           coalesce(bool_or(same_number AND same_type AND same_amount AND same_day), false) AS by_plan,
           coalesce(bool_or(same_number AND same_plan AND same_amount AND same_day), false) AS by_type,
           coalesce(bool_or(same_number AND same_type AND same_plan AND same_day), false) AS by_amount,
           coalesce(bool_or(same_number AND same_type AND same_plan AND same_amount AND next_day), false) AS by_day
    FROM pairs GROUP BY ALL
)
SELECT numero, type_recharge, formule, montant, source_in_zebra, year, month, day,
       CASE WHEN EXISTS (SELECT 1 FROM dropped x WHERE x.side <> c.source_in_zebra AND x.numero = c.numero
                          AND x.formule IS NOT DISTINCT FROM c.formule AND x.montant IS NOT DISTINCT FROM c.montant
                          AND x.day IS NOT DISTINCT FROM c.day) THEN 'dropped'
            WHEN by_number THEN 'number' WHEN by_plan THEN 'plan' WHEN by_type THEN 'type'
            WHEN by_amount THEN 'amount' WHEN by_day THEN 'day' ELSE 'no_counterpart' END AS cause
FROM causes c
