-- The six raw sales tables with their columns named by role.
SELECT 'ccl' AS feed, geography AS store_id, product, upc_id AS upc_no,
       dollar_sales AS dollars_text, unit_sales AS units_text, week_end_date AS week_text,
       unique_id, loaded_at, retail_group,
       NULL AS promo_dollars_text, NULL AS promo_units_text, NULL AS promo_type
FROM raw_ccl_sales
UNION ALL
SELECT 'pfg', geography, product, upc_id, dollar_sales, unit_sales, week_end_date,
       unique_id, loaded_at, retail_group, NULL, NULL, NULL
FROM raw_pfg_sales
UNION ALL
SELECT 'sby', store_id, product, upc_no, dollar_sales_all_sales, unit_sales_all_sales,
       week_end_date, unique_id, loaded_at, retail_group, NULL, NULL, NULL
FROM raw_sby_sales
UNION ALL
SELECT 'lcl', site_number, upc_description, upc, sales_amount, units, week_end_date,
       unique_id, loaded_at, retail_group, promo_sales, promo_units, NULL
FROM raw_lcl_sales
UNION ALL
SELECT 'mtr', store_no, product, upc_id, dollar_sales, unit_sales, week_end_date,
       unique_id, loaded_at, retail_group, NULL, NULL, NULL
FROM raw_mtr_sales
UNION ALL
SELECT 'fcl', store_number, product_name, upc, dollar_sales, unit_sales, week_end_date,
       unique_id, loaded_at, retail_group, NULL, NULL, promotion_type_name
FROM raw_fcl_sales
