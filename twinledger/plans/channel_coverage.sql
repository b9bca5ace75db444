WITH pairs AS (
    SELECT canal_recharge, channel_name, count(*) AS rows, sum(montant) AS amount
    FROM in_topups GROUP BY canal_recharge, channel_name
),
typed AS (
    SELECT p.*,
        (SELECT r.label FROM topup_types r
          WHERE r.in_canal = p.canal_recharge
            AND (r.in_channels IS NULL OR coalesce(list_contains(r.in_channels, p.channel_name), false))
          ORDER BY r.rule_no LIMIT 1) AS label
    FROM pairs p
)
SELECT canal_recharge, channel_name, CAST(rows AS BIGINT) AS rows, CAST(amount AS BIGINT) AS amount,
       (label IS NOT NULL OR coalesce(canal_recharge = 'Ca Seddo', false)) AS kept, label
FROM typed
