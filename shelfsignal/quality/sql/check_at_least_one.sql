SELECT site_number, upc, count(*) AS row_count
FROM raw_lcl_sales
GROUP BY ALL
HAVING bool_and(promo_units IS NULL)
