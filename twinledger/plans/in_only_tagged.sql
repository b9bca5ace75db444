WITH /*conformed*/
SELECT numero, type_recharge, formule, montant, 'IN' AS source_in_zebra, year, month, day
FROM (SELECT * FROM in_conformed EXCEPT SELECT * FROM zebra_conformed)
