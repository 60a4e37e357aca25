-- uses: promo_rows
WITH marked AS (
    SELECT *, week_end_date - 7 IS DISTINCT FROM lag(week_end_date) OVER (
        PARTITION BY retail_group, banner, upc_no ORDER BY week_end_date
    ) AS opens
    FROM promo_rows
    WHERE promoted
), dated AS (
    SELECT *, max(if(opens, week_end_date, NULL)) OVER (
        PARTITION BY retail_group, banner, upc_no ORDER BY week_end_date
    ) AS first_week
    FROM marked
)
SELECT retail_group, banner, upc_no, first_week, max(week_end_date) AS last_week,
       count(*) AS week_count, sum(dollars)::DOUBLE AS dollar_sales,
       sum(unit_sales)::BIGINT AS unit_sales, max(pct_off) AS max_pct_off
FROM dated
GROUP BY ALL
