-- uses: sales_rows
SELECT retail_group, date_trunc('month', week_end_date)::DATE AS month_start,
       count(DISTINCT pod) AS pod_count, count(DISTINCT unique_store_id) AS store_count,
       count(DISTINCT upc_no) AS upc_count
FROM sales_rows
WHERE week_end_date IS NOT NULL
GROUP BY ALL
