-- uses: stage_lcl_sales
SELECT retail_group, store_id, upc_no, week_end_date, unit_sales, promo_unit_sales
FROM stage_lcl_sales
WHERE promo_unit_sales > unit_sales
