-- The last loaded version of each raw row, with ties going to the greatest row as a whole.
WITH versions (feed, store_id, upc_no, dollars_text, units_text, week_text, retail_group) AS (
    (SELECT DISTINCT ON (upc_id, geography, week_end_date)
         'ccl', geography, upc_id, dollar_sales, unit_sales, week_end_date, retail_group
     FROM raw_ccl_sales ORDER BY loaded_at DESC, COLUMNS(*) DESC)
    UNION ALL
    (SELECT DISTINCT ON (upc_id, geography, week_end_date)
         'pfg', geography, upc_id, dollar_sales, unit_sales, week_end_date, retail_group
     FROM raw_pfg_sales ORDER BY loaded_at DESC, COLUMNS(*) DESC)
    UNION ALL
    (SELECT DISTINCT ON (upc_no, store_id, week_end_date)
         'sby', store_id, upc_no, dollar_sales_all_sales, unit_sales_all_sales, week_end_date,
         retail_group
     FROM raw_sby_sales ORDER BY loaded_at DESC, COLUMNS(*) DESC)
    UNION ALL
    (SELECT DISTINCT ON (upc, site_number, week_end_date)
         'lcl', site_number, upc, sales_amount, units, week_end_date, retail_group
     FROM raw_lcl_sales ORDER BY loaded_at DESC, COLUMNS(*) DESC)
    UNION ALL
    (SELECT DISTINCT ON (upc_id, store_no, week_end_date)
         'mtr', store_no, upc_id, dollar_sales, unit_sales, week_end_date, retail_group
     FROM raw_mtr_sales ORDER BY loaded_at DESC, COLUMNS(*) DESC)
    UNION ALL
    (SELECT DISTINCT ON (upc, store_number, week_end_date, promotion_type_name)
         'fcl', store_number, upc, dollar_sales, unit_sales, week_end_date, retail_group
     FROM raw_fcl_sales ORDER BY loaded_at DESC, COLUMNS(*) DESC)
)
SELECT *, NULL::VARCHAR AS promo_dollars_text, NULL::VARCHAR AS promo_units_text FROM versions
