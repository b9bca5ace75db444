WITH /*subscriber_regions*/,
departments AS (
    SELECT number, arg_min(departement, (-n, departement)) AS departement
    FROM (SELECT number, departement, count(*) AS n FROM numbered JOIN regions USING (number, region) WHERE departement IS NOT NULL GROUP BY ALL)
    GROUP BY number
),
communes AS (
    SELECT number, arg_min(commune_arrondissement, (-n, commune_arrondissement)) AS commune_arrondissement
    FROM (SELECT number, commune_arrondissement, count(*) AS n
          FROM numbered JOIN regions USING (number, region) JOIN departments USING (number, departement)
          WHERE commune_arrondissement IS NOT NULL GROUP BY ALL)
    GROUP BY number
),
segments AS (
    SELECT number, arg_min(segment, (-n, segment)) AS segment
    FROM (SELECT number, segment, count(*) AS n FROM numbered WHERE segment IS NOT NULL GROUP BY ALL) GROUP BY number
),
markets AS (
    SELECT number, arg_min(marche, (-n, marche)) AS marche
    FROM (SELECT number, marche, count(*) AS n FROM numbered WHERE marche IS NOT NULL GROUP BY ALL) GROUP BY number
),
plans AS (
    SELECT number, arg_min(formule, (-n, formule)) AS formule
    FROM (SELECT number, formule, count(*) AS n FROM numbered WHERE formule IS NOT NULL GROUP BY ALL) GROUP BY number
),
spans AS (
    SELECT number,
           min(CASE WHEN regexp_full_match(day, '[0-9]{8}') AND try_strptime(day, '%Y%m%d') IS NOT NULL THEN day END) AS first_day,
           max(CASE WHEN regexp_full_match(day, '[0-9]{8}') AND try_strptime(day, '%Y%m%d') IS NOT NULL THEN day END) AS last_day,
           count(*) AS rows
    FROM numbered WHERE number IS NOT NULL GROUP BY number
)
SELECT number AS numero, region, departement, commune_arrondissement, segment, marche, formule, first_day, last_day, rows
FROM spans LEFT JOIN regions USING (number) LEFT JOIN departments USING (number) LEFT JOIN communes USING (number)
LEFT JOIN segments USING (number) LEFT JOIN markets USING (number) LEFT JOIN plans USING (number)
