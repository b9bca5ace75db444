SELECT timezone('UTC', date_recharge) AS date_recharge, heure_recharge, canal_recharge, rech_carte_verte,
       montant_recharge AS montant, type_recharge, type_recharge_desc, msisdn AS numero, formule, year, month, day
FROM zebra_topups
