-- uses: promo_mart
SELECT retail_group, banner, upc_no, any_value(avg_price) AS avg_price, count(*) AS week_count
FROM promo_mart
GROUP BY ALL
HAVING count(DISTINCT promo_mart.avg_price) = 1
