-- uses: priced_sales
WITH places AS (
    SELECT retail_group || '|' || store_no AS store, retail_group, radians(latitude) AS lat,
           radians(longitude) AS lon
    FROM raw_stores
    WHERE store_no IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    QUALIFY row_number() OVER (PARTITION BY store ORDER BY latitude, longitude) = 1
), pairs AS (
    SELECT a.store AS store_a, b.store AS store_b, 2 * 3961 * 1.60934 * asin(least(1, sqrt(
        sin((a.lat - b.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ^ 2
    ))) AS distance_km
    FROM places a JOIN places b ON a.store < b.store AND a.retail_group <> b.retail_group
    WHERE distance_km <= 5
), prices AS (
    SELECT unique_store_id AS store, upc_no, week_end_date, sum(dollars) / sum(unit_sales) AS price
    FROM priced_sales
    GROUP BY ALL
)
SELECT store_a, store_b, distance_km, count(b.price) AS shared_item_weeks,
       avg(a.price / b.price) AS price_ratio
FROM pairs
LEFT JOIN prices a ON a.store = store_a
LEFT JOIN prices b
    ON b.store = store_b AND b.upc_no = a.upc_no AND b.week_end_date = a.week_end_date
GROUP BY ALL
