SELECT order_key, logger_key, site_id, state, packaging, thermal_range, transport_mode,
    declared_equipment, collected_at, delivered_at, is_delivered, copies, variants
FROM main_rows JOIN (
    SELECT order_key, logger_key, count(*) AS copies, count(DISTINCT (
        site_id, state, packaging, thermal_range, transport_mode, declared_equipment,
        collected_at, delivered_at, is_delivered
    )) AS variants
    FROM shipments GROUP BY ALL
) USING (order_key, logger_key)
