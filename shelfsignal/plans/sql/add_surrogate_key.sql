SELECT upc, store_number, week_end_date, promotion_type_name,
       md5(concat(upc, '-', store_number, '-', week_end_date, '-', promotion_type_name))
           AS surrogate_key
FROM raw_fcl_sales
