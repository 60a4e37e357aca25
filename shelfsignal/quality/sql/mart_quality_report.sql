-- uses: staged_cells
-- uses: product_missing
-- uses: retail_calendar
-- uses: check_relationships
WITH cells AS (
    SELECT table_name, column_name, value FROM staged_cells
    UNION ALL
    SELECT 'product', *
    FROM (SELECT product, upc, upc_int::VARCHAR AS upc_int FROM product_dimension)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'product_missing', * FROM (SELECT * EXCLUDE (brand) FROM product_missing)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'calendar', *
    FROM (SELECT COLUMNS(* EXCLUDE (w_no, week_index))::VARCHAR FROM retail_calendar)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT *, count(*) AS copies FROM cells GROUP BY ALL
), results AS (
    SELECT table_name, column_name, 'not_null' AS test_name, count(*) - count(value) AS failures
    FROM cells GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, 'unique', count(value) FILTER (copies > 1)
    FROM counted
    WHERE table_name || '.' || column_name
        IN ('stores.unique_store_id', 'product.upc', 'calendar.date')
    GROUP BY ALL
    UNION ALL
    SELECT 'stores', 'channel', 'accepted_values', count(DISTINCT channel)
    FROM stores_mart WHERE channel NOT IN ('Discount', 'Conventional')
    UNION ALL
    SELECT table_name, column_name, 'relationships', coalesce(sum(row_count), 0)::BIGINT
    FROM (
        VALUES ('sales_to_product', 'sales', 'upc_no'), ('product_to_sales', 'product', 'upc'),
               ('sales_to_stores', 'sales', 'unique_store_id'),
               ('stores_to_sales', 'stores', 'unique_store_id')
    ) declared (relationship, table_name, column_name)
    LEFT JOIN check_relationships USING (relationship)
    GROUP BY ALL
)
SELECT *, failures = 0 AS passed FROM results
