-- uses: priced_sales
-- uses: stores_mart
SELECT upc_no, year(week_end_date) AS sales_year,
       sum(if(channel = 'Discount', unit_sales, 0))::BIGINT AS discount_units,
       sum(if(channel = 'Conventional', unit_sales, 0))::BIGINT AS conventional_units,
       sum(dollars) FILTER (channel = 'Discount') / nullif(discount_units, 0) AS discount_price,
       sum(dollars) FILTER (channel = 'Conventional') / nullif(conventional_units, 0)
           AS conventional_price,
       discount_price / conventional_price AS price_index
FROM priced_sales JOIN stores_mart USING (unique_store_id)
GROUP BY upc_no, sales_year
