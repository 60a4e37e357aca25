-- uses: promo_mart
SELECT retail_group, upc_no, coalesce(p, 0) AS promo_rows, coalesce(s, 0) AS sales_rows,
       greatest(coalesce(p, 0) - coalesce(s, 0), 1) AS row_count_delta
FROM (SELECT retail_group, upc_no, count(*) AS p FROM promo_mart GROUP BY ALL)
FULL JOIN (SELECT retail_group, upc_no, count(*) AS s FROM sales_rows GROUP BY ALL)
    USING (retail_group, upc_no)
WHERE coalesce(p, 0) >= coalesce(s, 0)
