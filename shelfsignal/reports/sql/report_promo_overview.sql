-- uses: promo_rows
SELECT year(week_end_date) AS sales_year, coalesce(sum(dollars), 0)::DOUBLE AS dollar_sales,
       coalesce(sum(unit_sales), 0)::BIGINT AS unit_sales,
       coalesce(sum(promo_dollars), 0)::DOUBLE AS promo_dollar_sales,
       coalesce(sum(unit_sales) FILTER (promoted), 0)::BIGINT AS promo_unit_sales,
       sum(promo_dollars) / nullif(sum(dollars), 0) AS promo_share
FROM promo_rows
GROUP BY ROLLUP (sales_year)
