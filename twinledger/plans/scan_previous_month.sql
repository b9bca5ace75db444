WITH /*run_date*/
SELECT i.msisdn, i.channel_name, i.channel_ca_recharge, i.type_recharge, i.canal_recharge, i.montant, i.segment,
       i.formule, i.marche, i.region, i.departement, i.commune_arrondissement, i.zone_drv, i.zone_drvnew, i.zone_dvri,
       i.zone_dvrinew, i.year, i.month, i.day
FROM in_topups i, prev_month p
WHERE regexp_full_match(trim(i.year), '[+-]?[0-9]+') AND regexp_full_match(trim(i.month), '[+-]?[0-9]+')
  AND CAST(trim(i.year) AS INTEGER) = p.py AND CAST(trim(i.month) AS INTEGER) = p.pm
