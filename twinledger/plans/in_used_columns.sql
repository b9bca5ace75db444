SELECT msisdn, canal_recharge, channel_name, montant, formule, day FROM in_topups
