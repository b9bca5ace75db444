in_kept AS (
    SELECT i.*,
        (SELECT r.label FROM topup_types r
          WHERE r.in_canal = i.canal_recharge
            AND (r.in_channels IS NULL OR coalesce(list_contains(r.in_channels, i.channel_name), false))
          ORDER BY r.rule_no LIMIT 1) AS label
    FROM in_topups i
    WHERE i.canal_recharge = 'Ca Seddo'
       OR EXISTS (SELECT 1 FROM topup_types r WHERE r.in_canal = i.canal_recharge
                     AND (r.in_channels IS NULL OR coalesce(list_contains(r.in_channels, i.channel_name), false)))
)
