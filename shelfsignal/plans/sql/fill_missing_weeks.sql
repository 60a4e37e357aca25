-- uses: promo_mart
WITH spans AS (
    SELECT retail_group, banner, upc_no, min(week_end_date) AS first, max(week_end_date) AS last
    FROM promo_mart
    GROUP BY ALL
), weeks AS (
    SELECT *, unnest(generate_series(0, (last - first) // 7)) AS n FROM spans
)
SELECT w.retail_group, w.banner, w.upc_no, w.first + 7 * n::INT AS week_end_date,
       n + 1 AS week_number, p.upc_no IS NOT NULL AS is_observed,
       if(is_observed, p.unit_sales, 0) AS unit_sales, avg_price
FROM weeks w
LEFT JOIN promo_mart p
    ON p.retail_group = w.retail_group AND p.banner IS NOT DISTINCT FROM w.banner
    AND p.upc_no = w.upc_no AND p.week_end_date = w.first + 7 * n::INT
