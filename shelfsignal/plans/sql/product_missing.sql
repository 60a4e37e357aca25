-- uses: sales_rows
SELECT sales_rows.product, upc_no, retail_group, brand
FROM sales_rows LEFT JOIN product_master ON upc = upc_no
WHERE brand IS NULL
