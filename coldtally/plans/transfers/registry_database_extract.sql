SELECT i.id AS item_id, order_code, client, serial_number, included_at
FROM registry_items i
LEFT JOIN registry_orders o ON o.id = fk_order
LEFT JOIN registry_devices d ON d.id = fk_device
