SELECT timezone('UTC', date_recharge) AS date_recharge, heure_recharge, canal_recharge, rech_carte_verte, montant_recharge,
       type_recharge, type_recharge_desc, msisdn, formule, year, month, day
FROM zebra_topups WHERE type_recharge IN (SELECT zebra_code FROM topup_types)
