WITH trips AS (
    SELECT order_key, logger_key, coalesce(state, '') AS state, mode_label, is_delivered,
        epoch(if(is_delivered, delivered_at, TIMESTAMP '2026-07-01') - collected_at) / 3600 AS hours
    FROM main_rows
), finished AS (
    FROM trips WHERE is_delivered AND hours > 0
), lanes AS (
    SELECT state, mode_label, list(hours ORDER BY hours)[(19 * count(*) + 19) // 20] AS own_limit
    FROM finished GROUP BY state, mode_label HAVING count(*) >= 20
)
FROM (
    SELECT order_key, logger_key, state, mode_label, hours AS elapsed_hours, coalesce(own_limit, (
        SELECT list(hours ORDER BY hours)[(19 * count(*) + 19) // 20] FROM finished
    )) AS limit_hours
    FROM trips LEFT JOIN lanes USING (state, mode_label) WHERE NOT is_delivered
)
WHERE elapsed_hours > limit_hours
