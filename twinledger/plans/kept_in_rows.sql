WITH /*kept_in*/
SELECT msisdn, channel_name, channel_ca_recharge, type_recharge, canal_recharge, montant, segment, formule, marche,
       region, departement, commune_arrondissement, zone_drv, zone_drvnew, zone_dvri, zone_dvrinew, year, month, day
FROM in_kept
