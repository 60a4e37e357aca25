SELECT promotion_type_name, count(*) AS row_count
FROM raw_fcl_sales
WHERE promotion_type_name IN ('TEST', 'Unknown', 'Void')
GROUP BY ALL
