-- uses: product_missing
-- uses: product_dimension
WITH per_upc AS (
    SELECT upc_no, upc_int, count(*) AS row_count, count(DISTINCT retail_group) AS retailer_count,
           coalesce(sum(dollars), 0)::DOUBLE AS dollar_sales, min(week_end_date) AS first_week,
           max(week_end_date) AS last_week
    FROM sales_rows
    WHERE upc_no IN (SELECT upc_no FROM product_missing)
    GROUP BY ALL
), suggested AS (
    SELECT (
        SELECT min(upc) FROM product_dimension p WHERE p.upc_int = per_upc.upc_int AND upc <> upc_no
    ) AS suggested_upc, *
    FROM per_upc
)
SELECT upc_no,
       CASE
           WHEN upc_no IN (SELECT upc FROM product_master) THEN 'no_brand'
           WHEN suggested_upc IS NOT NULL THEN 'format'
           ELSE 'unknown'
       END AS reason,
       * EXCLUDE (upc_no, upc_int)
FROM suggested
