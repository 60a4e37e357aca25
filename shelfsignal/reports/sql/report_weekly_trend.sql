-- uses: promo_rows
SELECT week_end_date, count(*) AS item_count, count(*) FILTER (promoted) AS promo_item_count,
       sum(dollars)::DOUBLE AS dollar_sales,
       sum(promo_dollars) / nullif(sum(dollars), 0) AS promo_share,
       sum(pct_off * depth_weight) / nullif(sum(depth_weight), 0) AS avg_pct_off
FROM promo_rows
GROUP BY week_end_date
