WITH /*kept_in*/
SELECT msisdn, canal_recharge, channel_name, label AS type_recharge FROM in_kept
