-- uses: promo_mart
WITH numbered AS (
    SELECT *, avg_price::DECIMAL(24, 2) AS price,
           dense_rank() OVER (ORDER BY retail_group, banner, upc_no) AS series,
           row_number() OVER (ORDER BY retail_group, banner, upc_no, week_end_date) AS n
    FROM promo_mart
), peaks AS (
    SELECT a.series, a.n, a.price,
           coalesce(
               100 * arg_max(b.price, b.n) FILTER (b.n < a.n) <= 95 * a.price
               AND 100 * arg_min(b.price, b.n) FILTER (b.n > a.n) <= 95 * a.price, false
           ) AS is_lone,
           100 * max(b.price) FILTER (b.n <> a.n) <= 95 * a.price AS is_unmatched
    FROM numbered a JOIN numbered b ON a.series = b.series AND abs(a.n - b.n) <= 13
    GROUP BY a.series, a.n, a.price
)
SELECT a.retail_group, a.banner, a.upc_no, a.week_end_date, a.dollar_sales, a.avg_price,
       a.max_price_14w,
       CASE
           WHEN count(*) FILTER (
               b.n <= a.n AND NOT (is_lone AND is_unmatched) AND 100 * a.price <= 95 * b.price
           ) = 0 THEN 'price_spike'
           WHEN count(*) FILTER (b.n < a.n AND NOT is_lone AND 100 * a.price <= 95 * b.price) > 0
               AND count(b.price) FILTER (b.n > a.n) = 13
               AND count(*) FILTER (
                   b.n > a.n AND NOT (is_lone AND is_unmatched) AND 100 * a.price <= 95 * b.price
               ) = 0 THEN 'lasting_cut'
       END AS doubt
FROM numbered a JOIN peaks b ON a.series = b.series AND abs(a.n - b.n) <= 13
WHERE a.is_promo_week AND a.price > 0
GROUP BY ALL
HAVING doubt IS NOT NULL
