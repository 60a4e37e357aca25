-- uses: staged_cells
-- uses: check_relationships
WITH store_keys AS (
    SELECT *, count(*) AS copies
    FROM staged_cells WHERE column_name = 'unique_store_id' GROUP BY ALL
), results AS (
    SELECT retailer, table_name, column_name, 'not_null' AS test_name,
           count(*) - count(value) AS failures
    FROM staged_cells WHERE column_name NOT IN ('pod', 'channel') GROUP BY ALL
    UNION ALL
    SELECT retailer, table_name, column_name, 'unique', count(value) FILTER (copies > 1)
    FROM store_keys WHERE table_name = 'stores' GROUP BY ALL
    UNION ALL
    SELECT retailer, table_name, column_name, 'relationships',
           sum(copies) FILTER (orphan_key IS NOT NULL)
    FROM store_keys
    LEFT JOIN check_relationships ON orphan_key = value AND contains(relationship, 'stores')
    GROUP BY ALL
), expected AS (
    SELECT DISTINCT unnest((SELECT list(DISTINCT retailer) FROM results)) AS retailer,
           table_name, column_name, test_name
    FROM results
)
SELECT retailer AS retail_group, table_name, column_name, test_name,
       coalesce(failures, 0)::BIGINT AS failures
FROM expected LEFT JOIN results USING (retailer, table_name, column_name, test_name)
