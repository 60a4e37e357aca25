SELECT upc, count(*) AS row_count, count(promo_sales) / count(*) AS not_null_proportion
FROM raw_lcl_sales
GROUP BY upc
HAVING 100 * count(promo_sales) < 95 * count(*)
