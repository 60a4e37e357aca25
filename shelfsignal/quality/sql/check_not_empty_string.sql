SELECT store_number, upc, week_end_date, column_name
FROM raw_fcl_sales
UNPIVOT (detail FOR column_name IN (store_name, address, city, province, postal_code))
WHERE trim(detail, ' ') = ''
