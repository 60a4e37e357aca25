-- uses: promo_rows
SELECT upc_no, sum(max_price_14w::DECIMAL(24, 2) * unit_sales) / sum(unit_sales) AS regular_price,
       sum(avg_price::DECIMAL(24, 2) * unit_sales) FILTER (promoted)
           / sum(unit_sales) FILTER (promoted) AS promo_price,
       count(*) FILTER (promoted) AS promo_weeks,
       promo_price / nullif(regular_price, 0) AS price_ratio
FROM promo_rows
WHERE unit_sales > 0 AND avg_price IS NOT NULL
GROUP BY upc_no
