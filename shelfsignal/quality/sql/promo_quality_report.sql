-- uses: promo_mart
-- uses: retail_calendar
WITH outcomes AS (
    SELECT retail_group, banner, upc_no, week_end_date,
           retail_group IS NULL AS "not_null retail_group",
           banner IS NULL AS "not_null banner",
           upc_no IS NULL AS "not_null upc_no",
           week_end_date IS NULL AS "not_null week_end_date",
           week_index IS NULL AS "not_null week_index",
           dollar_sales IS NULL AS "not_null dollar_sales",
           unit_sales IS NULL AS "not_null unit_sales",
           dollar_sales < 0 AS "expression dollar_sales",
           unit_sales < 0 AS "expression unit_sales",
           avg_price < 0 AS "expression avg_price",
           max_price_14w < 0 AS "expression max_price_14w",
           pct_off NOT BETWEEN 0 AND 1 AS "expression pct_off",
           pct_off_bucket NOT IN ('Regular', '5-10%', '10-20%', '20%+')
               AS "accepted_values pct_off_bucket",
           week_end_date NOT IN (SELECT week_end_date FROM retail_calendar)
               AS "relationships week_end_date",
           count(*) OVER (PARTITION BY retail_group, banner, upc_no, week_index) > 1
               AS "unique_combination week_index"
    FROM promo_mart
)
SELECT retail_group, banner, upc_no, week_end_date,
       split_part(test, ' ', 1) AS test_name, split_part(test, ' ', 2) AS column_name
FROM outcomes UNPIVOT (broken FOR test IN (COLUMNS(' ')))
WHERE broken
