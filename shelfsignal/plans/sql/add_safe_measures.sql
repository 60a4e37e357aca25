-- uses: sales_rows
SELECT store_id, upc_no, week_end_date,
       (coalesce(dollars, 0) - coalesce(promo_dollars, 0))::DOUBLE AS regular_dollars,
       coalesce(unit_sales, 0) - coalesce(promo_unit_sales, 0) AS regular_units,
       dollar_sales / nullif(unit_sales, 0) AS unit_price,
       promo_dollars / nullif(promo_unit_sales, 0) AS promo_price,
       regular_dollars / nullif(regular_units, 0) AS regular_price
FROM sales_rows
WHERE feed = 'lcl'
