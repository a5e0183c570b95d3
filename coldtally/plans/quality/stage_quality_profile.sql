WITH judged AS (
    SELECT site_id, count(*) OVER (PARTITION BY site_id) AS site_rows, [
        if(order_key IS NULL, 'blank_order', NULL),
        if(logger_key IS NULL, 'blank_logger', NULL),
        if(order_key <> order_code OR logger_key <> logger, 'padded_key', NULL),
        if(macro_region IS NULL, 'unknown_state', NULL),
        if(mode_label = '', 'unknown_mode', NULL),
        if(thermal_type = '', 'unknown_thermal', NULL),
        if(collected_at IS NULL, 'no_collection', NULL),
        if(is_delivered AND delivered_at IS NULL, 'no_delivery_time', NULL),
        if(NOT is_delivered AND delivered_at IS NOT NULL, 'transit_with_time', NULL),
        if(delivery_time < collected_at, 'delivered_before_collected', NULL),
        if(delivery_time >= '2026-07-01', 'future_delivery', NULL),
        if(has_pair AND count(*) OVER same_pair > 1, 'repeated_pair', NULL)
    ] AS faults
    FROM shipments LEFT JOIN state_codes USING (state)
    WINDOW same_pair AS (PARTITION BY order_key, logger_key)
)
SELECT site_id, fault, count(*) AS faulty_rows, count(*) / site_rows AS share
FROM (SELECT *, unnest(faults) AS fault FROM judged)
WHERE fault IS NOT NULL GROUP BY site_id, site_rows, fault
