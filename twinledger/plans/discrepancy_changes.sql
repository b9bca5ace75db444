WITH /*runs*/,
run_order AS (
    SELECT run_month, lead(run_month) OVER (ORDER BY run_month) AS next_month FROM runs
),
earlier AS (
    SELECT next_month AS run_month, d.* EXCLUDE (run_month) FROM run_details d JOIN run_order USING (run_month)
    WHERE next_month IS NOT NULL
)
SELECT run_month, 'new' AS change, * EXCLUDE (run_month) FROM (SELECT * FROM run_details EXCEPT SELECT * FROM earlier)
UNION ALL
SELECT run_month, 'cleared' AS change, * EXCLUDE (run_month) FROM (SELECT * FROM earlier EXCEPT SELECT * FROM run_details)
