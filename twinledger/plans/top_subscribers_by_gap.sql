WITH /*detail*/,
per AS (
    SELECT numero,
           CAST(count(*) FILTER (WHERE source_in_zebra = 'IN') AS BIGINT) AS in_rows,
           CAST(count(*) FILTER (WHERE source_in_zebra = 'ZEBRA') AS BIGINT) AS ze_rows,
           coalesce(sum(montant) FILTER (WHERE source_in_zebra = 'IN'), 0.0) AS in_amount,
           coalesce(sum(montant) FILTER (WHERE source_in_zebra = 'ZEBRA'), 0.0) AS ze_amount,
           coalesce(sum(abs(montant)), 0.0) AS unmatched
    FROM detail WHERE numero IS NOT NULL GROUP BY numero
)
SELECT CAST(row_number() OVER (ORDER BY unmatched DESC, numero ASC) AS INTEGER) AS rank,
       numero, in_rows, ze_rows, in_amount, ze_amount, unmatched
FROM per
ORDER BY unmatched DESC, numero ASC
LIMIT 20
