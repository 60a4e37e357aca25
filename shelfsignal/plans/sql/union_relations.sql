SELECT * EXCLUDE (unique_id) REPLACE (make_timestamp(epoch_us(loaded_at))::DATE AS loaded_at)
FROM (
    SELECT 'raw_ccl_sales' AS source_table, * FROM raw_ccl_sales
    UNION ALL BY NAME SELECT 'raw_sby_sales' AS source_table, * FROM raw_sby_sales
    UNION ALL BY NAME SELECT 'raw_mtr_sales' AS source_table, * FROM raw_mtr_sales
)
WHERE week_end_date IS NOT NULL
