SELECT 'stage' AS dataset, coalesce(order_code, '') AS pedido, coalesce(logger, '') AS logger,
    coalesce(state, '') AS uf, coalesce(packaging, '') AS embalagem,
    coalesce(thermal_range, '') AS faixa, equipment AS equipamento, mode_label AS modal,
    thermal_type AS tipo_termico, status, coalesce(collected_at::DATE::TEXT, '') AS data_coleta,
    coalesce(delivery_time::DATE::TEXT, '') AS data_entrega, delivered_month AS mes_entrega
FROM shipments WHERE collected_at >= '2025-12-01'
UNION ALL BY NAME
SELECT 'sla' AS dataset, item_id::TEXT AS order_item_id, order_key AS pedido, logger_key AS logger,
    coalesce(client, '') AS cliente, equipment AS equipamento, mode_label AS modal,
    delivery_time::DATE::TEXT AS data_entrega, delivered_month AS mes_entrega,
    coalesce(included_at::DATE::TEXT, '') AS data_inclusao, coalesce(days, 0) AS dias,
    if(is_on_time, 'dentro', 'fora') AS status_sla
FROM sla_items WHERE delivery_time >= '2026-01-01'
