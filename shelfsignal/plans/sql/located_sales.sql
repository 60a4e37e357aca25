-- uses: sales_rows
-- uses: stores_mart
SELECT stores_mart.retail_group, banner, week_index, sales_rows.* EXCLUDE (retail_group)
FROM sales_rows
JOIN stores_mart ON stores_mart.unique_store_id = sales_rows.unique_store_id
JOIN business_weeks ON end_week = week_end_date
