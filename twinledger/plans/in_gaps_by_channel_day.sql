WITH /*copy_counts*/,
in_rows AS (
    SELECT i.msisdn AS numero,
        (SELECT r.label FROM in_rules r
          WHERE r.in_canal = i.canal_recharge
            AND (r.in_channels IS NULL OR coalesce(list_contains(r.in_channels, i.channel_name), false))
          ORDER BY r.rule_no LIMIT 1) AS type_recharge,
        i.formule, CAST(i.montant AS DOUBLE) AS montant, substr(i.day, 1, 4) AS year, substr(i.day, 5, 2) AS month,
        i.day, i.canal_recharge, i.channel_name, i.montant AS raw_amount
    FROM in_topups i
    WHERE i.canal_recharge = 'Ca Seddo'
       OR EXISTS (SELECT 1 FROM in_rules r WHERE r.in_canal = i.canal_recharge
                     AND (r.in_channels IS NULL OR coalesce(list_contains(r.in_channels, i.channel_name), false)))
),
in_only AS (SELECT * FROM copy_counts WHERE l > 0 AND r = 0)
SELECT x.canal_recharge, x.channel_name, x.day, CAST(count(*) AS BIGINT) AS rows, CAST(sum(x.raw_amount) AS BIGINT) AS amount,
       CAST(count(DISTINCT x.numero) AS BIGINT) AS subscribers
FROM in_rows x
WHERE EXISTS (SELECT 1 FROM in_only o
               WHERE o.numero IS NOT DISTINCT FROM x.numero AND o.type_recharge IS NOT DISTINCT FROM x.type_recharge
                 AND o.formule IS NOT DISTINCT FROM x.formule AND o.montant IS NOT DISTINCT FROM x.montant
                 AND o.year IS NOT DISTINCT FROM x.year AND o.month IS NOT DISTINCT FROM x.month
                 AND o.day IS NOT DISTINCT FROM x.day)
GROUP BY x.canal_recharge, x.channel_name, x.day
