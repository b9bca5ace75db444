WITH /*conformed*/
SELECT formule, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT numero) AS BIGINT) AS subscribers
FROM zebra_conformed
WHERE regexp_matches(formule, '(?i)PREPAID|POSTPAID|HYBRIDE')
GROUP BY formule
