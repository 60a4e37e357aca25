-- uses: promo_mart
SELECT retail_group, banner, upc_no, week_end_date, week_index,
       lag(week_index) OVER (PARTITION BY retail_group, banner, upc_no ORDER BY week_end_date)
           AS previous_week_index
FROM promo_mart
QUALIFY week_index <> previous_week_index + 1
