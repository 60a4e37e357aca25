-- uses: sales_rows
SELECT feed, store_id, product, upc_no, upc_int, dollar_sales, unit_sales, week_end_date,
       retail_group, unique_store_id, pod
FROM sales_rows
