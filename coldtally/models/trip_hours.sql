SELECT order_key, logger_key,
    if(delivery_time > collected_at, epoch(delivery_time - collected_at) / 3600, NULL) AS hours,
    CASE WHEN collected_at >= '2026-05-01' THEN 'held_out'
        WHEN delivery_time < '2026-05-01' AND hours IS NOT NULL THEN 'learning'
    END AS role
FROM main_rows
