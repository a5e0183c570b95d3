SELECT item_id, order_key, logger_key, client, equipment, mode_label, delivered_at, included_at,
    days AS days_to_include, is_on_time AS within_sla
FROM sla_items
