WITH /*conformed*/,
-- Under the proposed rules only the rows now kept without a type change.
in_then AS (SELECT * REPLACE (coalesce(type_recharge, 'Recharge C2S') AS type_recharge) FROM in_conformed),
before AS (
    SELECT 'IN' AS source_in_zebra, * FROM (SELECT * FROM in_conformed EXCEPT SELECT * FROM zebra_conformed)
    UNION ALL SELECT 'ZEBRA', * FROM (SELECT * FROM zebra_conformed EXCEPT SELECT * FROM in_conformed)
),
after AS (
    SELECT 'IN' AS source_in_zebra, * FROM (SELECT * FROM in_then EXCEPT SELECT * FROM zebra_conformed)
    UNION ALL SELECT 'ZEBRA', * FROM (SELECT * FROM zebra_conformed EXCEPT SELECT * FROM in_then)
),
marked AS (
    SELECT source_in_zebra, type_recharge, montant, 1 AS b, 0 AS a, 0 AS cleared, 0 AS added FROM before
    UNION ALL SELECT source_in_zebra, type_recharge, montant, 0, 1, 0, 0 FROM after
    UNION ALL SELECT source_in_zebra, type_recharge, montant, 0, 0, 1, 0 FROM (SELECT * FROM before EXCEPT SELECT * FROM after)
    UNION ALL SELECT source_in_zebra, type_recharge, montant, 0, 0, 0, 1 FROM (SELECT * FROM after EXCEPT SELECT * FROM before)
)
SELECT source_in_zebra, type_recharge, CAST(sum(b) AS BIGINT) AS rows_before, CAST(sum(a) AS BIGINT) AS rows_after,
       CAST(sum(cleared) AS BIGINT) AS cleared, CAST(sum(added) AS BIGINT) AS added,
       coalesce(sum(montant) FILTER (b = 1), 0) AS amount_before, coalesce(sum(montant) FILTER (a = 1), 0) AS amount_after
FROM marked GROUP BY source_in_zebra, type_recharge
