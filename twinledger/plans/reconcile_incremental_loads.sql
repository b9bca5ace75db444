WITH /*detail*/
SELECT numero, type_recharge, formule, montant, source_in_zebra,
       nullif(year, '') AS year, nullif(month, '') AS month, nullif(day, '') AS day
FROM detail
