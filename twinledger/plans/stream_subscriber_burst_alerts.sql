SELECT msisdn, timezone('UTC', date_trunc('hour', date_recharge)) AS hour_start,
       CAST(count(*) AS BIGINT) AS topups, sum(montant_recharge) AS amount
FROM zebra_topups
WHERE msisdn IS NOT NULL AND date_recharge IS NOT NULL
GROUP BY msisdn, date_trunc('hour', date_recharge)
HAVING count(*) >= 20
