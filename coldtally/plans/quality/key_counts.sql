SELECT field, coalesce(key, '') AS key_value, count(*) AS stage_rows
FROM (
    SELECT unnest(['order', 'logger']) AS field, unnest([order_key, logger_key]) AS key
    FROM shipments
)
GROUP BY ALL
