WITH /*conformed*/
SELECT numero, type_recharge, formule, montant, year, month, day FROM in_conformed
