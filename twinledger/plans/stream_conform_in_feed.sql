WITH /*conformed*/
SELECT numero, type_recharge, formule, montant,
       nullif(year, '') AS year, nullif(month, '') AS month, nullif(day, '') AS day
FROM in_conformed
