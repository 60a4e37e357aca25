-- uses: sales_rows
SELECT retail_group, store_id, upc_no, week_end_date, unnest(list_distinct([
    if(store_id IS NULL, 'store_id', NULL), if(week_end_date IS NULL, 'week_end_date', NULL),
    if(dollar_sales IS NULL, 'dollar_sales', NULL), if(unit_sales IS NULL, 'unit_sales', NULL)
])) AS column_name
FROM sales_rows
