-- uses: promo_rows
SELECT *, dense_rank() OVER (PARTITION BY report_level ORDER BY round(promo_share, 6) DESC)
    AS share_rank
FROM (
    SELECT CASE grouping(retail_group, banner) WHEN 0 THEN 'banner' WHEN 1 THEN 'retailer'
               ELSE 'total' END AS report_level,
           retail_group, banner, coalesce(sum(dollars), 0)::DOUBLE AS dollar_sales,
           sum(promo_dollars) / nullif(sum(dollars), 0) AS promo_share,
           sum(pct_off * depth_weight) / nullif(sum(depth_weight), 0) AS avg_pct_off
    FROM promo_rows
    GROUP BY ROLLUP (retail_group, banner)
)
