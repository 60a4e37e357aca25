-- uses: promo_mart
-- uses: sales_by_outlet
-- uses: weekly_rows with located_sales = sales_by_outlet as outlet_weeks
-- uses: peak_rows with weekly_rows = outlet_weeks as outlet_peaks
-- uses: promo_mart with peak_rows = outlet_peaks as outlet_promo
SELECT p.retail_group, p.banner, p.upc_no, p.week_end_date, p.is_promo_week,
       count(*) AS store_count, count(*) FILTER (s.is_promo_week) AS promo_store_count,
       count(*) FILTER (s.is_promo_week) / count(*) AS compliance,
       min(s.avg_price) AS min_store_price, max(s.avg_price) AS max_store_price
FROM promo_mart p
JOIN outlet_promo s
    ON s.retail_group = p.retail_group AND s.banner.name IS NOT DISTINCT FROM p.banner
    AND s.upc_no = p.upc_no AND s.week_end_date = p.week_end_date
GROUP BY ALL
