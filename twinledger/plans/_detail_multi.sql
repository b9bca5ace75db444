/*copy_counts*/,
detail_multi AS (
    SELECT numero, type_recharge, formule, montant,
           CASE WHEN l > r THEN 'IN' ELSE 'ZEBRA' END AS source_in_zebra, year, month, day
    FROM copy_counts, range(abs(l - r)) AS t(i)
    WHERE l <> r
)
