-- uses: promo_mart
SELECT retail_group, banner, upc_no, week_end_date, avg_price, pct_off_bucket AS exact_bucket,
       is_promo_week AS exact_flag, max_price_14w,
       CASE
           WHEN float_flag AND depth >= 2e-1 THEN '20%+'
           WHEN float_flag AND depth >= 1e-1 THEN '10-20%'
           WHEN float_flag AND depth >= 5e-2 THEN '5-10%'
           ELSE 'Regular'
       END AS float_bucket,
       float_flag
FROM (
    SELECT *, avg_price <= 95e-2 * max_price_14w AS float_flag,
           (max_price_14w - avg_price) / nullif(max_price_14w, 0) AS depth
    FROM promo_mart
)
WHERE exact_bucket <> float_bucket OR exact_flag <> float_flag
