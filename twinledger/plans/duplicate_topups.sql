WITH /*copy_counts*/
SELECT 'IN' AS feed, numero, type_recharge, formule, montant, year, month, day, l AS copies, r AS other_copies
FROM copy_counts WHERE l >= 2
UNION ALL
SELECT 'ZEBRA' AS feed, numero, type_recharge, formule, montant, year, month, day, r AS copies, l AS other_copies
FROM copy_counts WHERE r >= 2
