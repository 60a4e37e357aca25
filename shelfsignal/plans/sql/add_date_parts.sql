-- uses: sales_rows
SELECT retail_group, d AS week_end_date, row_count, dayname(d) AS day_name,
       isodow(d) AS iso_day_of_week, dayofyear(d) AS day_of_year, monthname(d) AS month_name,
       d - dayofweek(d)::INT AS sunday_week_start, date_trunc('week', d)::DATE AS iso_week_start,
       week(d) AS iso_week_of_year, d + ((10 - isodow(d)) % 7)::INT AS business_week_end
FROM (SELECT retail_group, week_end_date AS d, count(*) AS row_count FROM sales_rows GROUP BY ALL)
