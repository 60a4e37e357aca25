-- uses: sales_text
WITH loads AS (
    SELECT retail_group, make_timestamp(epoch_us(loaded_at))::DATE AS date_day, feed FROM sales_text
), spine AS (
    SELECT retail_group,
           unnest(range(DATE '2023-01-01', DATE '2025-11-05', INTERVAL 1 DAY))::DATE AS date_day
    FROM (SELECT DISTINCT retail_group FROM loads)
)
SELECT retail_group, date_day, count(feed) AS row_count
FROM spine LEFT JOIN loads USING (retail_group, date_day)
GROUP BY ALL
