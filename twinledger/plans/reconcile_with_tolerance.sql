WITH /*detail_dates*/
SELECT numero, type_recharge, formule, montant, source_in_zebra, year, month, day
FROM dated x
WHERE NOT EXISTS (
    SELECT 1 FROM dated o
    WHERE o.source_in_zebra <> x.source_in_zebra
      AND o.numero = x.numero AND o.type_recharge = x.type_recharge AND o.formule = x.formule
      AND abs(date_diff('day', o.dt, x.dt)) <= 1
      AND abs(o.montant - x.montant) <= 1.0
)
