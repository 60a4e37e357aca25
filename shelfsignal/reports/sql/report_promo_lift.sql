-- uses: promo_rows
SELECT retail_group, banner, upc_no, count(*) FILTER (promoted) AS promo_weeks,
       count(*) FILTER (NOT promoted) AS regular_weeks,
       avg(unit_sales) FILTER (promoted) AS promo_units,
       avg(unit_sales) FILTER (NOT promoted) AS regular_units,
       promo_units / nullif(regular_units, 0) - 1 AS lift
FROM promo_rows
WHERE unit_sales IS NOT NULL
GROUP BY retail_group, banner, upc_no
