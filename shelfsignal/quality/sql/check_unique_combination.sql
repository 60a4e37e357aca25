-- uses: sales_rows
SELECT retail_group, store_id, upc_no, week_end_date, count(*) AS row_count
FROM sales_rows
GROUP BY ALL
HAVING row_count > 1
