-- Input rows with their load month (yyyyMM, null if year or month isn't a calendar month).
loaded_in AS (
    SELECT *, CASE WHEN regexp_full_match(year, '[0-9]{4}') AND regexp_full_match(month, '0?[1-9]|1[0-2]')
                   THEN year || lpad(month, 2, '0') END AS load_month FROM in_topups
),
loaded_zebra AS (
    SELECT *, CASE WHEN regexp_full_match(year, '[0-9]{4}') AND regexp_full_match(month, '0?[1-9]|1[0-2]')
                   THEN year || lpad(month, 2, '0') END AS load_month FROM zebra_topups
)
