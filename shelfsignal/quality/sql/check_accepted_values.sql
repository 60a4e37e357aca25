SELECT promotion_type_name, count(*) AS row_count
FROM raw_fcl_sales
WHERE promotion_type_name NOT IN ('Regular', 'Flyer', 'Price Cut', 'Member''s Deal', 'Clearance')
GROUP BY ALL
