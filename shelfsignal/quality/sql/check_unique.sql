-- uses: sales_text
SELECT unique_id, count(*) AS row_count FROM sales_text GROUP BY ALL HAVING count(unique_id) > 1
