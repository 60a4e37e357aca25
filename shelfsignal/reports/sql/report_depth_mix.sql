-- uses: promo_rows
SELECT retail_group, pct_off_bucket, count(*) AS week_count, sum(dollars)::DOUBLE AS dollar_sales,
       coalesce(sum(unit_sales), 0)::BIGINT AS unit_sales,
       sum(dollars) / nullif(sum(sum(dollars)) OVER (PARTITION BY retail_group), 0) AS sales_share
FROM promo_rows
GROUP BY retail_group, pct_off_bucket
