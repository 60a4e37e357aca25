-- uses: product_dimension
-- uses: product_missing
-- uses: retail_calendar
-- uses: promo_rows
SELECT 'sales' AS table_name, count(*) AS row_count,
       coalesce(sum(dollars), 0)::DOUBLE AS dollar_sales
FROM sales_rows
UNION ALL SELECT 'stores', count(*), NULL FROM stores_mart
UNION ALL SELECT 'product', count(*), NULL FROM product_dimension
UNION ALL SELECT 'product_missing', count(*), NULL FROM product_missing
UNION ALL SELECT 'calendar', count(*), NULL FROM retail_calendar
UNION ALL SELECT 'promo', count(*), coalesce(sum(dollars), 0)::DOUBLE FROM promo_rows
