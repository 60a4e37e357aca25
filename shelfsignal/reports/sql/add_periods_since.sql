-- uses: sales_rows
SELECT pod, sold AS last_sale_date, today - sold AS days_since,
       (today - sold - dayofweek(today) + dayofweek(sold)) // 7 AS weeks_since,
       date_diff('month', sold, today) AS months_since,
       date_diff('quarter', sold, today) AS quarters_since,
       year(today) - year(sold) AS years_since
FROM (
    SELECT pod, max(week_end_date) AS sold, DATE '2025-11-04' AS today
    FROM sales_rows
    WHERE pod IS NOT NULL AND week_end_date IS NOT NULL AND unit_sales > 0
    GROUP BY pod
)
