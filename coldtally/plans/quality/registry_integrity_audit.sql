SELECT 'registry_orders' AS source_table, id AS row_id, 'blank_code' AS fault
FROM coded_orders WHERE order_key IS NULL
UNION ALL
SELECT 'registry_orders', id, 'duplicate_code'
FROM coded_orders o SEMI JOIN coded_orders e ON e.order_key = o.order_key AND e.id < o.id
UNION ALL
SELECT 'registry_orders', id, 'no_items'
FROM registry_orders o ANTI JOIN registry_items ON fk_order = o.id
UNION ALL
SELECT 'registry_devices', id, 'blank_serial' FROM serial_devices WHERE logger_key IS NULL
UNION ALL
SELECT 'registry_devices', id, 'duplicate_serial'
FROM serial_devices d SEMI JOIN serial_devices e ON e.logger_key = d.logger_key AND e.id < d.id
UNION ALL
SELECT 'registry_items', id, 'null_order' FROM registry_items WHERE fk_order IS NULL
UNION ALL
SELECT 'registry_items', id, 'null_device' FROM registry_items WHERE fk_device IS NULL
UNION ALL
SELECT 'registry_items', id, 'unknown_order'
FROM registry_items ANTI JOIN registry_orders o ON o.id = fk_order WHERE fk_order IS NOT NULL
UNION ALL
SELECT 'registry_items', id, 'unknown_device'
FROM registry_items ANTI JOIN registry_devices d ON d.id = fk_device WHERE fk_device IS NOT NULL
UNION ALL
SELECT 'registry_items', id, 'no_time' FROM registry_items WHERE included_at IS NULL
UNION ALL
SELECT 'registry_items', item_id, 'duplicate_pair' FROM registrations
QUALIFY item_id > min(item_id) OVER (PARTITION BY order_key, logger_key)
