WITH /*loaded*/,
/*conformed_loads*/
SELECT numero, type_recharge, formule, montant, substr(day, 1, 4) AS year, substr(day, 5, 2) AS month, day,
       count(*) FILTER (side = 'IN') AS in_copies, count(*) FILTER (side = 'ZEBRA') AS ze_copies,
       min(load_month) FILTER (side = 'IN') AS in_load, min(load_month) FILTER (side = 'ZEBRA') AS ze_load
FROM conformed_loads
GROUP BY numero, type_recharge, formule, montant, day
