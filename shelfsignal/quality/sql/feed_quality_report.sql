-- uses: stage_lcl_sales
-- uses: stage_fcl_sales
WITH results (table_name, column_name, failures) AS (
    SELECT 'lcl_sales', 'promo_dollar_sales', count(*)
    FROM stage_lcl_sales WHERE promo_dollar_sales IS NULL
    UNION ALL SELECT 'lcl_sales', 'promo_unit_sales', count(*)
    FROM stage_lcl_sales WHERE promo_unit_sales IS NULL
    UNION ALL SELECT 'fcl_sales', 'promo_type', count(*)
    FROM stage_fcl_sales WHERE promo_type IS NULL
    UNION ALL SELECT 'lcl_stores', 'division', count(*)
    FROM raw_stores WHERE feed = 'lcl' AND division IS NULL
    UNION ALL SELECT 'sby_stores', 'division', count(*)
    FROM raw_stores WHERE feed = 'sby' AND division IS NULL
    UNION ALL SELECT 'sby_stores', 'format_name', count(*)
    FROM raw_stores WHERE feed = 'sby' AND format_name IS NULL
    UNION ALL SELECT 'pfg_stores', 'province_name', count(*)
    FROM raw_stores WHERE feed = 'pfg' AND province IS NULL
)
SELECT table_name, column_name, 'not_null' AS test_name, failures, failures = 0 AS passed
FROM results
