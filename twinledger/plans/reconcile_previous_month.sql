WITH /*run_date*/,
in_topups_m AS (
    SELECT i.* FROM in_topups i, prev_month p
    WHERE regexp_full_match(trim(i.year), '[+-]?[0-9]+') AND regexp_full_match(trim(i.month), '[+-]?[0-9]+')
      AND CAST(trim(i.year) AS INTEGER) = p.py AND CAST(trim(i.month) AS INTEGER) = p.pm
),
zebra_topups_m AS (
    SELECT z.* FROM zebra_topups z, prev_month p
    WHERE regexp_full_match(trim(z.year), '[+-]?[0-9]+') AND regexp_full_match(trim(z.month), '[+-]?[0-9]+')
      AND CAST(trim(z.year) AS INTEGER) = p.py AND CAST(trim(z.month) AS INTEGER) = p.pm
),
/*summary_of_months*/
SELECT type_recharge, CAST(ecart_cnt AS BIGINT) AS ecart_cnt, CAST(ecart_mnt AS DOUBLE) AS ecart_mnt,
       CAST(in_cnt AS BIGINT) AS in_cnt, CAST(in_mnt AS DOUBLE) AS in_mnt,
       CAST(ze_cnt AS BIGINT) AS ze_cnt, CAST(ze_mnt AS DOUBLE) AS ze_mnt, year, month, day
FROM summary
ORDER BY year NULLS FIRST, month NULLS FIRST, day NULLS FIRST, type_recharge NULLS FIRST
