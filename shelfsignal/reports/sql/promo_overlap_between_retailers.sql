-- uses: promo_rows
WITH sold AS (
    SELECT upc_no, week_end_date, retail_group, bool_or(promoted) AS promoted
    FROM promo_rows
    GROUP BY ALL
)
SELECT upc_no, a.retail_group AS retail_group_a, b.retail_group AS retail_group_b,
       count(*) AS shared_weeks, count(*) FILTER (a.promoted AND b.promoted) AS both_promo,
       count(*) FILTER (a.promoted AND NOT b.promoted) AS only_a,
       count(*) FILTER (b.promoted AND NOT a.promoted) AS only_b
FROM sold a JOIN sold b USING (upc_no, week_end_date)
WHERE a.retail_group < b.retail_group
GROUP BY ALL
