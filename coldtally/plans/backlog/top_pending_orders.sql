SELECT state, (row_number() OVER (
        PARTITION BY state ORDER BY loggers DESC, oldest_delivery, order_key
    ))::INT AS position,
    order_key, loggers, oldest_delivery,
    loggers / sum(loggers) OVER (PARTITION BY state) AS state_share
FROM (
    SELECT coalesce(state, '') AS state, order_key, count(*) AS loggers,
        min(delivery_time) AS oldest_delivery
    FROM pending WHERE order_key IS NOT NULL GROUP BY ALL
)
QUALIFY position <= 10
