-- uses: located_sales
-- Amounts are rounded to whole cents in integers, with halves going away from zero.
WITH sums AS (
    SELECT retail_group, banner, upc_no, min(product) AS product, week_end_date, week_index,
           (sum(dollars) * 10000)::HUGEINT AS amount, sum(unit_sales)::BIGINT AS unit_sales
    FROM located_sales
    GROUP BY ALL
)
SELECT * EXCLUDE (amount),
       sign(amount) * ((abs(amount) + 50) // 100) AS cents,
       sign(amount) * sign(unit_sales)
           * ((abs(amount) + 50 * abs(unit_sales)) // nullif(100 * abs(unit_sales), 0)) AS price
FROM sums
