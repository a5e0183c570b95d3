SELECT item_id, days > 2 AS is_late
FROM sla_items WHERE days IS NOT NULL AND delivery_time >= '2026-05-01'
