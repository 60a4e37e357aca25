-- uses: sales_text
-- Every raw row with its typed values, and for each field whether it has text but no value.
WITH cleaned AS (
    SELECT *, trim(upc_no, ' ') AS u, trim(units_text, ' ') AS n, trim(week_text, ' ') AS w,
           trim(if(feed = 'lcl', translate(dollars_text, '$,', ''), dollars_text), ' ') AS d,
           trim(translate(promo_dollars_text, '$,', ''), ' ') AS pd,
           trim(promo_units_text, ' ') AS pn
    FROM sales_text
), typed AS (
    SELECT *,
           '-?[0-9]{1,12}(\.[0-9]{1,4})?' AS money, '-?[0-9]{1,9}' AS whole,
           if(regexp_full_match(u, '[0-9]{1,18}'), u, NULL)::BIGINT AS upc_int,
           if(regexp_full_match(d, money), d, NULL)::DECIMAL(16, 4) AS dollars,
           if(regexp_full_match(n, whole), n, NULL)::BIGINT AS unit_sales,
           if(regexp_full_match(pd, money), pd, NULL)::DECIMAL(16, 4) AS promo_dollars,
           if(regexp_full_match(pn, whole), pn, NULL)::BIGINT AS promo_unit_sales,
           CASE
               WHEN contains(w, '0000') THEN NULL
               WHEN feed = 'mtr' AND regexp_full_match(w, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                   THEN try_strptime(w, '%m/%d/%Y')
               WHEN feed <> 'mtr' AND regexp_full_match(w, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN try_strptime(w, '%Y-%m-%d')
           END::DATE AS week_end_date
    FROM cleaned
)
SELECT * EXCLUDE (u, d, n, w, pd, pn, money, whole),
       coalesce(u, '') <> '' AND upc_int IS NULL AS bad_upc,
       coalesce(d, '') <> '' AND dollars IS NULL AS bad_dollars,
       coalesce(n, '') <> '' AND unit_sales IS NULL AS bad_units,
       coalesce(w, '') <> '' AND week_end_date IS NULL AS bad_week
FROM typed
