/*conformed*/,
copy_counts AS (
    SELECT numero, type_recharge, formule, montant, year, month, day,
           CAST(sum(l) AS BIGINT) AS l, CAST(sum(r) AS BIGINT) AS r
    FROM (SELECT *, 1 AS l, 0 AS r FROM in_conformed UNION ALL SELECT *, 0 AS l, 1 AS r FROM zebra_conformed)
    GROUP BY ALL
)
