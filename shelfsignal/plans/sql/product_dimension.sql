SELECT product, upc, try_cast(upc AS BIGINT) AS upc_int, * EXCLUDE (product, upc)
FROM product_master
WHERE upc IS NULL OR regexp_full_match(trim(upc, ' '), '[0-9]{0,18}')
