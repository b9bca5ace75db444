WITH /*detail_dates*/,
i AS (SELECT * FROM dated WHERE source_in_zebra = 'IN' AND numero IS NOT NULL AND type_recharge IS NOT NULL AND formule IS NOT NULL),
z AS (SELECT * FROM dated WHERE source_in_zebra = 'ZEBRA' AND numero IS NOT NULL AND type_recharge IS NOT NULL AND formule IS NOT NULL)
SELECT i.numero, i.type_recharge, i.formule, 'amount' AS kind, i.day AS in_day, z.day AS ze_day,
       i.montant AS in_montant, z.montant AS ze_montant, CAST(0 AS INTEGER) AS day_gap, i.montant - z.montant AS amount_gap
FROM i JOIN z ON i.numero = z.numero AND i.type_recharge = z.type_recharge AND i.formule = z.formule AND i.day = z.day
WHERE i.montant IS NOT NULL AND z.montant IS NOT NULL AND i.montant <> z.montant
UNION ALL
SELECT i.numero, i.type_recharge, i.formule, 'day' AS kind, i.day AS in_day, z.day AS ze_day,
       i.montant AS in_montant, z.montant AS ze_montant, CAST(date_diff('day', i.dt, z.dt) AS INTEGER) AS day_gap,
       i.montant - z.montant AS amount_gap
FROM i JOIN z ON i.numero = z.numero AND i.type_recharge = z.type_recharge AND i.formule = z.formule AND i.montant = z.montant
WHERE abs(date_diff('day', i.dt, z.dt)) = 1
