WITH /*conformed*/,
i AS (SELECT numero, year, month, count(*) AS in_cnt, coalesce(sum(montant), 0) AS in_mnt
      FROM in_conformed WHERE numero IS NOT NULL GROUP BY ALL),
z AS (SELECT numero, year, month, count(*) AS ze_cnt, coalesce(sum(montant), 0) AS ze_mnt
      FROM zebra_conformed WHERE numero IS NOT NULL GROUP BY ALL),
j AS (
    SELECT coalesce(i.numero, z.numero) AS numero, coalesce(i.year, z.year) AS year, coalesce(i.month, z.month) AS month,
           CAST(coalesce(in_cnt, 0) AS BIGINT) AS in_cnt, CAST(coalesce(in_mnt, 0) AS DOUBLE) AS in_mnt,
           CAST(coalesce(ze_cnt, 0) AS BIGINT) AS ze_cnt, CAST(coalesce(ze_mnt, 0) AS DOUBLE) AS ze_mnt
    FROM i FULL OUTER JOIN z
      ON i.numero = z.numero AND i.year IS NOT DISTINCT FROM z.year AND i.month IS NOT DISTINCT FROM z.month
)
SELECT * FROM j WHERE in_cnt <> ze_cnt OR in_mnt <> ze_mnt
