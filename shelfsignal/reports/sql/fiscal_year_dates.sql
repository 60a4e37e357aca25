-- uses: fiscal_sales
SELECT retail_group, y AS fiscal_year_number, fiscal_week AS fiscal_week_of_year,
       first_day AS fiscal_year_start_date, last_day AS fiscal_year_end_date,
       first_day + 7 * (fiscal_week - 1)::INT AS week_start_date,
       coalesce(sum(dollars), 0)::DOUBLE AS dollar_sales,
       coalesce(sum(unit_sales), 0)::BIGINT AS unit_sales
FROM fiscal_sales
GROUP BY ALL
