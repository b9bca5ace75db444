WITH /*summary_corrected*/,
valid AS (
    SELECT * FROM summary_corrected
    WHERE regexp_full_match(day, '[0-9]{8}') AND try_strptime(day, '%Y%m%d') IS NOT NULL
),
stats AS (
    SELECT type_recharge, avg(ecart_cnt) AS mean, stddev_pop(ecart_cnt) AS sd FROM valid GROUP BY type_recharge
)
SELECT v.type_recharge, v.day, v.ecart_cnt, s.mean, s.sd, (v.ecart_cnt - s.mean) / s.sd AS z
FROM valid v JOIN stats s ON v.type_recharge IS NOT DISTINCT FROM s.type_recharge
WHERE s.sd > 0 AND abs(v.ecart_cnt - s.mean) > 3 * s.sd
