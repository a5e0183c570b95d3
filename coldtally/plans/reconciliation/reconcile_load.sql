SELECT order_code, logger, site_id, collected_at, delivery_time AS delivered_at, status, equipment,
    mode_label, thermal_type, collected_month, delivered_month,
    order_key || '+' || logger_key AS pair_key
FROM shipments
