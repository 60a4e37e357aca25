-- uses: typed_sales
-- uses: stores_mart
WITH listed AS (
    SELECT unique_store_id, count(*) AS listings FROM stores_mart GROUP BY ALL
), judged AS (
    SELECT retail_group, loaded_at, dollars, unit_sales, listings,
           CASE
               WHEN bad_upc OR bad_dollars OR bad_units OR bad_week THEN 'unreadable'
               WHEN listings IS NULL THEN 'unknown_store'
               WHEN NOT EXISTS (SELECT 1 FROM business_weeks WHERE end_week = week_end_date)
                   THEN 'unknown_week'
               WHEN listings > 1 THEN 'multiplied'
               ELSE 'counted'
           END AS outcome
    FROM typed_sales LEFT JOIN listed ON unique_store_id = retail_group || '|' || store_id
), weighed AS (
    SELECT *, if(outcome = 'unreadable', 0, 1) AS in_sales,
           if(outcome IN ('multiplied', 'counted'), listings, 0) AS in_mart
    FROM judged
)
SELECT retail_group, loaded_at, outcome, count(*) AS row_count,
       coalesce(sum(dollars * in_sales), 0)::DOUBLE AS dollar_sales,
       coalesce(sum(unit_sales * in_sales), 0)::BIGINT AS unit_sales,
       coalesce(sum(dollars * in_mart), 0)::DOUBLE AS mart_dollar_sales,
       coalesce(sum(unit_sales * in_mart), 0)::BIGINT AS mart_unit_sales
FROM weighed
GROUP BY ALL
