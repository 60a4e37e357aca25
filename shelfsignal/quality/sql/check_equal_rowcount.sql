-- uses: sales_rows
-- uses: stores_mart
SELECT retail_group, week_end_date, count(*) AS count_a,
       coalesce(sum(listings), 0)::BIGINT AS count_b, abs(count_a - count_b) AS diff_count
FROM sales_rows
LEFT JOIN (SELECT unique_store_id, count(*) AS listings FROM stores_mart GROUP BY ALL)
    USING (unique_store_id)
GROUP BY retail_group, week_end_date
HAVING count_a <> count_b
