-- uses: sales_mart
SELECT * FROM sales_mart
QUALIFY week_end_date >= max(week_end_date) OVER (PARTITION BY retail_group) - 112
