SELECT coalesce(order_code, '') AS order_code, coalesce(logger, '') AS logger,
    coalesce(state, '') AS state, coalesce(packaging, '') AS packaging,
    coalesce(thermal_range, '') AS thermal_range, coalesce(transport_mode, '') AS transport_mode,
    coalesce(strftime(collected_at, '%d/%m/%Y %H:%M'), '') AS collected_time,
    coalesce(strftime(delivered_at, '%d/%m/%Y %H:%M'), '') AS delivered_time
FROM shipment_stage
