-- uses: sales_mart
-- uses: stores_mart
-- Every cell of the sales and stores as text, with the retailer of its row.
SELECT 'sales' AS table_name, *
FROM (SELECT retail_group AS retailer, COLUMNS(*)::VARCHAR FROM sales_mart)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (retailer))))
UNION ALL
SELECT 'stores', *
FROM (SELECT retail_group AS retailer, COLUMNS(*)::VARCHAR FROM stores_mart)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (retailer))))
