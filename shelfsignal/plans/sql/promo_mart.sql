-- uses: peak_rows
SELECT retail_group, banner, upc_no, product, week_end_date, week_index,
       cents / 100 AS dollar_sales, unit_sales, price / 100 AS avg_price,
       peak / 100 AS max_price_14w,
       sign(peak) * ((20000 * (peak - price) + abs(peak)) // nullif(2 * abs(peak), 0)) / 10000
           AS pct_off,
       CASE
           WHEN peak > 0 AND 100 * price <= 80 * peak THEN '20%+'
           WHEN peak > 0 AND 100 * price <= 90 * peak THEN '10-20%'
           WHEN peak > 0 AND 100 * price <= 95 * peak THEN '5-10%'
           ELSE 'Regular'
       END AS pct_off_bucket,
       100 * price <= 95 * peak AS is_promo_week
FROM peak_rows
