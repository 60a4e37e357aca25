-- uses: fiscal_sales
SELECT retail_group, upc_no, y AS fiscal_year_number, past + 1 AS fiscal_period_number,
       past // 3 + 1 AS fiscal_quarter_number, past % 3 + 1 AS fiscal_period_of_quarter,
       count(DISTINCT fiscal_week) AS weeks_sold, coalesce(sum(dollars), 0)::DOUBLE AS dollar_sales,
       coalesce(sum(unit_sales), 0)::BIGINT AS unit_sales
FROM (
    -- The list holds the last week of each period but the twelfth.
    SELECT *,
           len([w FOR w IN [4, 9, 13, 17, 22, 26, 30, 35, 39, 43, 48] IF w < fiscal_week])
               AS past
    FROM fiscal_sales
)
GROUP BY ALL
