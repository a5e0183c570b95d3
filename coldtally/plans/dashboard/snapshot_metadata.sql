SELECT '01/07/2026 00:00' AS generated_at, '2025-12-01' AS stage_min_date,
    '2026-01-01' AS sla_min_date, 2 AS deadline_days,
    (SELECT count(DISTINCT order_key) FROM exclusions) AS excluded_orders,
    (SELECT count(DISTINCT (order_key, logger_key)) FROM registry_only) AS registry_only,
    count(*) FILTER (is_delivered) AS delivered_rows,
    count(*) FILTER (NOT is_delivered) AS transit_rows,
    (SELECT count(*) FROM sla_items WHERE delivery_time >= '2026-01-01') AS sla_items
FROM shipment_stage WHERE collected_at >= '2025-12-01'
