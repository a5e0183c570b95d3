SELECT status, dimension, label, count(*) AS stage_rows, count(DISTINCT order_key) AS orders,
    count(DISTINCT logger_key) AS loggers
FROM (
    SELECT *, unnest(['state', 'month', 'all']) AS dimension,
        unnest([coalesce(state, ''), collected_month, 'Todos']) AS label
    FROM shipments
)
GROUP BY ALL
