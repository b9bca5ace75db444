WITH codes AS (
    SELECT type_recharge, count(*) AS rows, sum(montant_recharge) AS amount FROM zebra_topups GROUP BY type_recharge
),
labels AS (
    SELECT zebra_code, arg_min(label, rule_no) AS label FROM topup_types GROUP BY zebra_code
)
SELECT c.type_recharge, CAST(c.rows AS BIGINT) AS rows, c.amount, l.label IS NOT NULL AS kept, l.label
FROM codes c LEFT JOIN labels l ON c.type_recharge = l.zebra_code
