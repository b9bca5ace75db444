WITH /*side_totals*/
SELECT * FROM side_totals
