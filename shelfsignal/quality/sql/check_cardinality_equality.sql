-- uses: deduplicate_sales
WITH every_row AS (SELECT upc, count(*) AS num_rows FROM raw_lcl_sales GROUP BY upc),
     latest AS (SELECT upc, count(*) AS num_rows FROM deduplicate_sales GROUP BY upc)
SELECT 'raw' AS side, * FROM every_row ANTI JOIN latest USING (upc, num_rows)
UNION ALL
SELECT 'deduplicated', * FROM latest ANTI JOIN every_row USING (upc, num_rows)
