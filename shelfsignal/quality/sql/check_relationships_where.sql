SELECT geography, upc_id, week_end_date, loaded_at
FROM raw_pfg_sales sales
WHERE loaded_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND NOT EXISTS (
    SELECT 1 FROM raw_stores
    WHERE feed = 'pfg' AND store_status = 'ACTIVE' AND store_no = sales.geography
)
