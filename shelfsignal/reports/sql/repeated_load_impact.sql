-- uses: sales_rows
-- uses: latest_raw_text
-- uses: typed_sales with sales_text = latest_raw_text as latest_typed
-- uses: sales_rows with typed_sales = latest_typed as latest_sales
WITH loaded AS (
    SELECT retail_group, week_end_date, count(*) AS n, coalesce(sum(dollars), 0) AS dollars
    FROM sales_rows
    GROUP BY ALL
), latest AS (
    SELECT retail_group, week_end_date, count(*) AS n, sum(dollars) AS dollars
    FROM latest_sales
    GROUP BY ALL
)
SELECT a.retail_group, a.week_end_date, a.n AS loaded_rows, coalesce(b.n, 0) AS latest_rows,
       a.dollars::DOUBLE AS loaded_dollars, coalesce(b.dollars, 0)::DOUBLE AS latest_dollars,
       (a.dollars - b.dollars) / nullif(b.dollars, 0) AS overstatement
FROM loaded a
LEFT JOIN latest b
    ON a.retail_group = b.retail_group AND a.week_end_date IS NOT DISTINCT FROM b.week_end_date
