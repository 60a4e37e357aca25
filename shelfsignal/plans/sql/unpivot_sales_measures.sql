-- uses: stage_lcl_sales
SELECT store_id, upc_no, week_end_date,
       unnest(['dollar_sales', 'unit_sales', 'promo_dollar_sales', 'promo_unit_sales'])
           AS field_name,
       unnest([dollar_sales, unit_sales, promo_dollar_sales, promo_unit_sales]) AS value
FROM stage_lcl_sales
