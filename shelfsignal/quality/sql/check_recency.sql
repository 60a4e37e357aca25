-- uses: sales_rows
SELECT retail_group, upc_no, max(week_end_date) AS most_recent, DATE '2025-10-07' AS threshold
FROM sales_rows
GROUP BY retail_group, upc_no
HAVING most_recent < threshold
