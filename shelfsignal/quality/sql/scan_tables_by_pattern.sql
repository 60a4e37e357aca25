-- uses: sales_text
SELECT 'raw_' || feed || '_sales' AS source_table, loaded_at, count(*) AS row_count,
       count(DISTINCT unique_id) AS distinct_ids, count(*) - count(unique_id) AS null_ids
FROM sales_text
WHERE feed <> 'fcl'
GROUP BY ALL
