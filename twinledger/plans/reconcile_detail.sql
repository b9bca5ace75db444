WITH /*detail*/
SELECT numero, type_recharge, formule, montant, source_in_zebra, year, month, day FROM detail
