WITH /*detail*/
SELECT source_in_zebra, formule, CAST(count(*) AS BIGINT) AS rows, sum(montant) AS amount,
       CAST(count(DISTINCT numero) AS BIGINT) AS subscribers
FROM detail GROUP BY source_in_zebra, formule
