-- uses: deduplicate_sales
-- uses: lcl_file_rows
SELECT * EXCLUDE (unique_id, loaded_at, retail_group, file_name, line_no),
       CASE
           WHEN file_name IS NULL THEN 'kept'
           WHEN count(loaded_at) OVER (PARTITION BY upc, site_number, week_end_date) > 0
               THEN 'replaced'
           ELSE 'inserted'
       END AS outcome
FROM (SELECT * FROM deduplicate_sales UNION ALL BY NAME SELECT * FROM lcl_file_rows)
QUALIFY 1 = row_number() OVER (
    PARTITION BY upc, site_number, week_end_date ORDER BY file_name DESC, line_no DESC
)
