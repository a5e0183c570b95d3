SELECT order_code, logger, site_id, state, packaging, thermal_range, transport_mode,
    declared_equipment, collected_at, delivered_at, is_delivered
FROM (
    FROM shipments ANTI JOIN newest_stage_changes USING (order_key, logger_key)
    UNION ALL BY NAME
    FROM newest_stage_changes WHERE NOT is_deleted
)
