WITH known AS (
    SELECT order_key, logger_key,
        (SELECT min(id) FROM coded_orders o WHERE o.order_key = p.order_key) AS fk_order,
        (SELECT min(id) FROM serial_devices d WHERE d.logger_key = p.logger_key) AS fk_device
    FROM pending_pairs p
), outcomes AS (
    SELECT *, CASE
        WHEN fk_order IS NOT NULL AND fk_device IS NOT NULL THEN 'inserted'
        WHEN fk_device IS NOT NULL THEN 'needs_order'
        WHEN fk_order IS NOT NULL THEN 'needs_device'
        ELSE 'needs_both'
    END AS outcome
    FROM known
)
SELECT *, CASE WHEN outcome = 'inserted' THEN (SELECT coalesce(max(id), 0) FROM registry_items)
    + row_number() OVER (PARTITION BY outcome ORDER BY order_key, logger_key)
END AS new_item_id
FROM outcomes
