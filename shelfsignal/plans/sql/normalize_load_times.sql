SELECT unique_id, epoch_us(date_trunc('second', loaded_at)) // 1000000 AS epoch_seconds,
       epoch_ms(date_trunc('millisecond', loaded_at)) AS epoch_millis,
       epoch_us(loaded_at) AS epoch_micros, date_trunc('second', loaded_at) AS loaded_second,
       strftime(timezone('America/Toronto', loaded_at), '%Y-%m-%d %H:%M:%S') AS local_time,
       (timezone('America/Toronto', loaded_at) + INTERVAL 12 HOURS)::DATE AS nearest_day
FROM raw_mtr_sales
