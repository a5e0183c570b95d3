SELECT order_key, logger_key, change_id, changed_at, site_id, state, collected_at,
    delivery_time AS delivered_at, is_delivered, equipment, mode_label, thermal_type
FROM newest_stage_changes WHERE NOT is_deleted
