SELECT if(feed IN ('ccl', 'sby'), geography, store_name) AS store_name,
       store_no AS store_id,
       CASE
           WHEN feed = 'ccl' THEN division
           WHEN feed = 'lcl' AND lower(banner_name) = 'nofuss' THEN 'NoFuss'
           WHEN feed = 'lcl' AND lower(banner_name) = 'plain label store' THEN 'plain label'
           WHEN feed = 'mtr' AND lower(banner_name) = 'bare pantry' THEN 'Bare Pantry'
           ELSE banner_name
       END AS banner,
       CASE feed WHEN 'ccl' THEN 'AB' WHEN 'pfg' THEN code ELSE province END AS province,
       if(feed = 'pfg', province, NULL) AS province_name,
       if(feed IN ('lcl', 'sby'), division, NULL) AS division,
       if(feed = 'sby', format_name, NULL) AS format_name,
       retail_group,
       retail_group || '|' || store_no AS unique_store_id
FROM raw_stores
LEFT JOIN (
    -- Canada's provinces and territories with their postal codes.
    VALUES ('ALBERTA', 'AB'), ('BRITISH COLUMBIA', 'BC'), ('MANITOBA', 'MB'),
           ('NEW BRUNSWICK', 'NB'), ('NEWFOUNDLAND AND LABRADOR', 'NL'),
           ('NORTHWEST TERRITORIES', 'NT'), ('NOVA SCOTIA', 'NS'), ('NUNAVUT', 'NU'),
           ('ONTARIO', 'ON'), ('PRINCE EDWARD ISLAND', 'PE'), ('QUEBEC', 'QC'),
           ('SASKATCHEWAN', 'SK'), ('YUKON', 'YT')
) codes (name, code) ON name = province
