-- uses: promo_rows
SELECT retail_group, category, brand, sum(dollars)::DOUBLE AS dollar_sales,
       sum(promo_dollars) / nullif(sum(dollars), 0) AS promo_share,
       sum(dollars) / nullif(sum(sum(dollars)) OVER (PARTITION BY retail_group, category), 0)
           AS category_share
FROM promo_rows
LEFT JOIN (
    SELECT upc, min(category) AS category, min(brand) AS brand FROM product_master GROUP BY upc
) ON upc = upc_no
GROUP BY retail_group, category, brand
