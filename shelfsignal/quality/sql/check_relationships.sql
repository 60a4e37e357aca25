-- uses: sales_mart
-- uses: stores_mart
-- uses: product_dimension
SELECT relationship, orphan_key, count(*) AS row_count
FROM (
    SELECT 'sales_to_stores' AS relationship, unique_store_id AS orphan_key
    FROM sales_mart ANTI JOIN stores_mart USING (unique_store_id)
    UNION ALL
    SELECT 'stores_to_sales', unique_store_id
    FROM stores_mart ANTI JOIN sales_mart USING (unique_store_id)
    UNION ALL
    SELECT 'sales_to_product', upc_no FROM sales_mart ANTI JOIN product_dimension ON upc = upc_no
    UNION ALL
    SELECT 'product_to_sales', upc FROM product_dimension ANTI JOIN sales_mart ON upc = upc_no
)
WHERE orphan_key IS NOT NULL
GROUP BY ALL
