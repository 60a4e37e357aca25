-- uses: weekly_rows
SELECT retail_group, banner, upc_no, product, week_end_date, week_index,
       cents / 100 AS dollar_sales, unit_sales, price / 100 AS avg_price
FROM weekly_rows
