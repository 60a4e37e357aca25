-- uses: promo_mart
WITH centred AS (
    SELECT retail_group, banner, upc_no,
           ln(avg_price) - avg(ln(avg_price)) OVER series AS x,
           ln(unit_sales) - avg(ln(unit_sales)) OVER series AS y,
           avg_price <> min(avg_price) OVER series AS varies
    FROM promo_mart
    WHERE avg_price > 0 AND unit_sales > 0
    WINDOW series AS (PARTITION BY retail_group, banner, upc_no)
)
SELECT upc_no, count(*) AS observation_count,
       count(DISTINCT (retail_group, banner)) AS series_count,
       if(bool_or(varies), sum(x * y) / nullif(sum(x * x), 0), NULL) AS elasticity
FROM centred
GROUP BY upc_no
