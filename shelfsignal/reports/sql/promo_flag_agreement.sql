-- uses: promo_rows
WITH evidence AS (
    SELECT retail_group, banner, upc_no, week_end_date,
           bool_or(coalesce(promo_unit_sales > 0, promo_type <> 'Regular')) AS reported
    FROM located_sales
    WHERE promo_unit_sales IS NOT NULL OR promo_type IS NOT NULL
    GROUP BY ALL
)
SELECT p.retail_group, p.banner, count(*) FILTER (promoted AND reported) AS both_count,
       count(*) FILTER (promoted AND NOT reported) AS detected_only,
       count(*) FILTER (reported AND NOT promoted) AS reported_only,
       count(*) FILTER (NOT reported AND NOT promoted) AS neither_count,
       count(*) FILTER (reported = promoted) / count(*) AS agreement
FROM promo_rows p
JOIN evidence e
    ON e.retail_group = p.retail_group AND e.banner IS NOT DISTINCT FROM p.banner
    AND e.upc_no = p.upc_no AND e.week_end_date = p.week_end_date
GROUP BY ALL
