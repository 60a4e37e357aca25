-- uses: sales_rows
-- In Toronto it is still Wednesday, October 15.
WITH periods (period_unit, period_offset, period_start, length) AS (
    SELECT 'day', n, DATE '2025-10-15' + n, INTERVAL 1 DAY FROM unnest([-7, -1, 0, 1, 7]) t (n)
    UNION ALL
    SELECT 'week', n, DATE '2025-10-12' + 7 * n, INTERVAL 7 DAYS FROM unnest([-52, -1, 0, 1]) t (n)
    UNION ALL
    SELECT 'month', n, (DATE '2025-10-01' + to_months(n))::DATE, INTERVAL 1 MONTH
    FROM unnest([-12, -1, 0, 1]) t (n)
)
SELECT retail_group, period_unit, period_offset::BIGINT AS period_offset, period_start,
       strftime(period_start, '%b') AS month_name, month(period_start) AS month_number,
       count(*) AS row_count, coalesce(sum(dollars), 0)::DOUBLE AS dollar_sales
FROM sales_rows
JOIN periods ON week_end_date >= period_start AND week_end_date < period_start + length
GROUP BY ALL
