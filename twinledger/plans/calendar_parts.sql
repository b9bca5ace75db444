SELECT day, substr(day, 1, 4) AS year, substr(day, 5, 2) AS month FROM in_topups
