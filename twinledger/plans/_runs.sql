-- The detail of every monthly run: all rows loaded up to its month, reconciled from scratch.
/*loaded*/,
/*conformed_loads*/,
runs AS (
    SELECT load_month AS run_month FROM loaded_in WHERE load_month IS NOT NULL
    UNION SELECT load_month FROM loaded_zebra WHERE load_month IS NOT NULL
),
run_details AS (
    SELECT run_month, numero, type_recharge, formule, montant, min(side) AS source_in_zebra,
           substr(day, 1, 4) AS year, substr(day, 5, 2) AS month, day
    FROM runs JOIN conformed_loads ON load_month IS NULL OR load_month <= run_month
    GROUP BY run_month, numero, type_recharge, formule, montant, day
    HAVING count(DISTINCT side) = 1
)
