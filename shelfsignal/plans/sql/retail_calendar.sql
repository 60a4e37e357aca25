WITH days AS (
    SELECT DATE '2020-01-01' + n::INT AS d, d - ((isodow(d) + 3) % 7)::INT AS thursday
    FROM range(2191) numbers (n)
)
SELECT d AS date, year(d) AS year, month(d) AS month, day(d) AS day, dayofweek(d) + 1 AS weekday,
       quarter(d) AS quarter, isodow(d) > 5 AS is_weekend, strftime(d, '%b') AS month_name,
       strftime(d, '%b/%y') AS month_year, thursday AS week_start, thursday + 6 AS week_end_date,
       week_no AS w_no, week_index
FROM days LEFT JOIN business_weeks ON end_week = thursday + 6
