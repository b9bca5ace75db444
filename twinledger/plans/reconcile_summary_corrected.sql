WITH /*summary_corrected*/
SELECT * FROM summary_corrected
ORDER BY year NULLS FIRST, month NULLS FIRST, day NULLS FIRST, type_recharge NULLS FIRST
