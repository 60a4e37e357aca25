-- uses: sales_rows
SELECT retail_group,
       if(sign(dollars) * sign(unit_sales) < 0, 0,
          least((dollars::DECIMAL(24, 4) * 10000)::BIGINT // (5000 * unit_sales) + 1, 41))
           AS bucket,
       count(*) AS row_count, sum(unit_sales)::BIGINT AS unit_sales
FROM sales_rows
WHERE dollars IS NOT NULL AND unit_sales <> 0
GROUP BY ALL
