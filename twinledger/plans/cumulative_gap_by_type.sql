WITH /*summary_corrected*/,
valid AS (
    SELECT * FROM summary_corrected
    WHERE regexp_full_match(day, '[0-9]{8}') AND try_strptime(day, '%Y%m%d') IS NOT NULL
)
SELECT a.type_recharge, a.day, a.ecart_cnt, a.ecart_mnt,
       CAST((SELECT sum(b.ecart_cnt) FROM valid b WHERE b.type_recharge IS NOT DISTINCT FROM a.type_recharge AND b.day <= a.day) AS BIGINT) AS cum_cnt,
       CAST((SELECT sum(b.ecart_mnt) FROM valid b WHERE b.type_recharge IS NOT DISTINCT FROM a.type_recharge AND b.day <= a.day) AS DOUBLE) AS cum_mnt
FROM valid a
