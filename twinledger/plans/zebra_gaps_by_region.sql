WITH /*detail*/,
/*subscriber_regions*/,
missing AS (
    SELECT z.montant, CASE WHEN length(digits) = 10 THEN '221' || digits ELSE nullif(digits, '') END AS number
    FROM (SELECT *, regexp_replace(numero, '[^0-9]', '', 'g') AS digits FROM zebra_conformed) z
    WHERE EXISTS (
        SELECT 1 FROM detail d
        WHERE d.source_in_zebra = 'ZEBRA' AND d.numero IS NOT DISTINCT FROM z.numero
          AND d.type_recharge IS NOT DISTINCT FROM z.type_recharge AND d.formule IS NOT DISTINCT FROM z.formule
          AND d.montant IS NOT DISTINCT FROM z.montant AND d.day IS NOT DISTINCT FROM z.day)
)
SELECT region, count(*) AS rows, sum(montant) AS amount, count(DISTINCT number) AS subscribers
FROM missing LEFT JOIN regions USING (number) GROUP BY region
