SELECT order_key, logger_key, site_id, delivered_at, change_id
FROM newest_stage_changes ANTI JOIN merged_registrations USING (order_key, logger_key)
WHERE is_delivered AND NOT is_deleted
