SELECT retail_group || '|' || store_number AS unique_store_id, store_number AS store_id,
       min(trim(store_name, ' ')) AS store_name, 'Fenwold Coop' AS banner,
       upper(min(trim(province, ' '))) AS province, retail_group
FROM raw_fcl_sales
GROUP BY retail_group, store_number
