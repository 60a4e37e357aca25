-- uses: sales_rows
-- The sales of fiscal 2020 to 2025. A year ends on the Saturday from January 28 to February 3.
WITH ends AS (
    SELECT y, make_date(y + 1, 1, 28) + (6 - dayofweek(make_date(y + 1, 1, 28)))::INT AS last_day
    FROM range(2019, 2026) years (y)
), years AS (
    SELECT y, lag(last_day) OVER (ORDER BY y) + 1 AS first_day, last_day FROM ends
)
SELECT *, (week_end_date - first_day) // 7 + 1 AS fiscal_week
FROM sales_rows JOIN years ON week_end_date BETWEEN first_day AND last_day
