WITH /*conformed*/
SELECT year, month, day, type_recharge, CAST(count(*) AS BIGINT) AS in_cnt, sum(montant) AS in_mnt
FROM (SELECT * FROM in_conformed EXCEPT SELECT * FROM zebra_conformed)
GROUP BY year, month, day, type_recharge
