-- uses: stage_store_lists
-- uses: derive_stores_from_sales
SELECT store_name, store_id, banner, province, retail_group, unique_store_id,
       if(EXISTS (SELECT 1 FROM discount_banners WHERE discount_banner = banner),
          'Discount', 'Conventional') AS channel
FROM (SELECT * FROM stage_store_lists UNION ALL BY NAME SELECT * FROM derive_stores_from_sales)
