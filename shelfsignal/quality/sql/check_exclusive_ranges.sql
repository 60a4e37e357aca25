-- uses: sales_rows
SELECT *, lead(lower_bound) OVER (
    PARTITION BY retail_group, upc_no ORDER BY lower_bound, upper_bound, product
) AS next_lower_bound
FROM (
    SELECT retail_group, upc_no, product, min(week_end_date) AS lower_bound,
           max(week_end_date) AS upper_bound
    FROM sales_rows
    WHERE week_end_date IS NOT NULL
    GROUP BY ALL
)
QUALIFY upper_bound >= next_lower_bound
