-- uses: typed_sales
SELECT feed, unique_id, loaded_at, 'upc_int' AS field_name, upc_no AS raw_value
FROM typed_sales WHERE bad_upc
UNION ALL
SELECT feed, unique_id, loaded_at, 'dollar_sales', dollars_text FROM typed_sales WHERE bad_dollars
UNION ALL
SELECT feed, unique_id, loaded_at, 'unit_sales', units_text FROM typed_sales WHERE bad_units
UNION ALL
SELECT feed, unique_id, loaded_at, 'week_end_date', week_text FROM typed_sales WHERE bad_week
