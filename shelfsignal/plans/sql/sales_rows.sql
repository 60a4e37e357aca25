-- uses: typed_sales
-- The readable rows. dollars is exact and dollar_sales is what results show.
SELECT *, dollars::DOUBLE AS dollar_sales,
       retail_group || '|' || store_id AS unique_store_id,
       retail_group || '|' || store_id || '|' || upc_no AS pod
FROM typed_sales
WHERE NOT (bad_upc OR bad_dollars OR bad_units OR bad_week)
