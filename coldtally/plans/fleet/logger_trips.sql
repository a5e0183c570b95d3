SELECT logger_key, row_number() OVER trips AS trip_no, order_key, collected_at,
    delivery_time AS delivered_at, lag(order_key) OVER trips AS previous_order,
    epoch(collected_at - lag(delivery_time) OVER trips) / 3600 AS idle_hours,
    lead(order_key) OVER trips IS NULL AS is_last
FROM main_rows WHERE collected_at IS NOT NULL
WINDOW trips AS (PARTITION BY logger_key ORDER BY collected_at, order_key)
