-- uses: sales_rows
SELECT retail_group, store_id, upc_no, week_end_date, 'dollar_sales' AS column_name,
       dollar_sales AS bad_value
FROM sales_rows WHERE dollars <= 0
UNION ALL
SELECT retail_group, store_id, upc_no, week_end_date, 'unit_sales', unit_sales
FROM sales_rows WHERE unit_sales NOT BETWEEN 0 AND 1000
