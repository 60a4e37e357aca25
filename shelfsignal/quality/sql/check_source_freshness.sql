WITH sources (source_name, last_loaded_at) AS (
    SELECT 'raw_ccl_sales', max(loaded_at) FROM raw_ccl_sales
    UNION ALL SELECT 'raw_pfg_sales', max(loaded_at) FROM raw_pfg_sales
    UNION ALL SELECT 'raw_sby_sales', max(loaded_at) FROM raw_sby_sales
    UNION ALL SELECT 'raw_lcl_sales', max(loaded_at) FROM raw_lcl_sales
    UNION ALL SELECT 'raw_mtr_sales', max(loaded_at) FROM raw_mtr_sales
    UNION ALL SELECT 'raw_fcl_sales', max(loaded_at) FROM raw_fcl_sales
    UNION ALL SELECT 'raw_' || feed || '_stores', max(loaded_at) FROM raw_stores GROUP BY feed
)
SELECT *, (epoch_us(TIMESTAMP '2025-11-04 12:00:00') - epoch_us(last_loaded_at)) / 3.6e9
           AS age_hours,
       CASE WHEN age_hours <= 24 THEN 'pass' WHEN age_hours <= 48 THEN 'warn' ELSE 'error' END
           AS status
FROM sources
