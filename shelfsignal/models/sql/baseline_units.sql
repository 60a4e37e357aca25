-- uses: promo_mart
WITH RECURSIVE series AS (
    SELECT retail_group, banner, upc_no, count(*) FILTER (is_promo_week) AS promo_weeks,
           coalesce(sum(unit_sales) FILTER (is_promo_week), 0)::BIGINT AS promo_units,
           list(unit_sales::HUGEINT) FILTER (NOT is_promo_week AND unit_sales > 0) AS kept
    FROM promo_mart
    GROUP BY ALL
), passes AS (
    SELECT *, len(kept) AS weeks FROM series WHERE len(kept) > 0
    UNION
    SELECT * EXCLUDE (n, s, q)
        REPLACE ([x FOR x IN kept IF (n * x - s) * (n * x - s) <= 9 * (n * q - s * s)] AS kept)
    FROM (
        SELECT *, len(kept) AS n, list_sum(kept) AS s, list_sum([x * x FOR x IN kept]) AS q
        FROM passes
    )
)
SELECT retail_group, banner, upc_no, list_avg(kept) AS baseline_units, len(kept) AS weeks_used,
       weeks - len(kept) AS weeks_removed, promo_weeks, promo_units,
       list_avg(kept) * promo_weeks AS expected_units
FROM passes
QUALIFY len(kept) = min(len(kept)) OVER (PARTITION BY retail_group, banner, upc_no)
