-- uses: weekly_rows
SELECT *, max(price) OVER (
    PARTITION BY retail_group, banner, upc_no ORDER BY week_end_date
    RANGE INTERVAL 91 DAYS PRECEDING
) AS peak
FROM weekly_rows
