-- uses: sales_rows
SELECT store_id, product, upc_no, upc_int, dollar_sales, unit_sales, week_end_date, retail_group,
       unique_store_id, pod, promo_type
FROM sales_rows
WHERE feed = 'fcl'
