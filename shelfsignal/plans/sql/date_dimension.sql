WITH days AS (
    SELECT unnest(range(min(start_week), max(end_week), INTERVAL 1 DAY))::DATE AS d
    FROM business_weeks
), shifted AS (
    SELECT d, (d - INTERVAL 1 YEAR)::DATE AS year_ago, d - dayofweek(d)::INT AS sunday,
           date_trunc('week', d)::DATE AS monday, date_trunc('quarter', d)::DATE AS quarter_start
    FROM days
)
SELECT d AS date_day, d - 1 AS prior_date_day, d + 1 AS next_date_day,
       year_ago AS prior_year_date_day, d - 364 AS prior_year_over_year_date_day,
       dayofweek(d) + 1 AS day_of_week, isodow(d) AS day_of_week_iso,
       dayname(d) AS day_of_week_name, strftime(d, '%a') AS day_of_week_name_short,
       day(d) AS day_of_month, dayofyear(d) AS day_of_year,
       sunday AS week_start_date, sunday + 6 AS week_end_date,
       sunday - 364 AS prior_year_week_start_date, sunday - 358 AS prior_year_week_end_date,
       strftime(d, '%U')::BIGINT AS week_of_year,
       monday AS iso_week_start_date, monday + 6 AS iso_week_end_date,
       monday - 364 AS prior_year_iso_week_start_date, monday - 358 AS prior_year_iso_week_end_date,
       week(d) AS iso_week_of_year, strftime(d - 364, '%U')::BIGINT AS prior_year_week_of_year,
       week(d - 364) AS prior_year_iso_week_of_year,
       month(d) AS month_of_year, monthname(d) AS month_name, strftime(d, '%b') AS month_name_short,
       date_trunc('month', d)::DATE AS month_start_date, last_day(d) AS month_end_date,
       date_trunc('month', year_ago)::DATE AS prior_year_month_start_date,
       last_day(year_ago) AS prior_year_month_end_date,
       quarter(d) AS quarter_of_year, quarter_start AS quarter_start_date,
       last_day(quarter_start + 70) AS quarter_end_date,
       year(d) AS year_number, make_date(year(d), 1, 1) AS year_start_date,
       make_date(year(d), 12, 31) AS year_end_date
FROM shifted
