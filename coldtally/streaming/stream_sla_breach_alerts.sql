WITH deliveries AS (
    SELECT order_key, logger_key, min(delivery_time) AS delivered_at,
        min(delivery_time)::DATE + 2 AS due_date
    FROM stage_feed ANTI JOIN exclusions USING (order_key)
    WHERE has_pair AND NOT is_deleted GROUP BY order_key, logger_key
), entries AS (
    SELECT order_key, logger_key, included_at
    FROM (FROM registry_items UNION ALL BY NAME FROM registry_changes WHERE NOT is_deleted)
    JOIN coded_orders o ON o.id = fk_order
    JOIN serial_devices d ON d.id = fk_device
)
FROM deliveries d ANTI JOIN entries e
    ON e.order_key = d.order_key AND e.logger_key = d.logger_key AND included_at::DATE <= due_date
WHERE due_date < '2026-07-22'
