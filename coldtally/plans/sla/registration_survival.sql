WITH subjects AS (
    SELECT equipment, count(item_id) > 0 AS has_event, greatest(
        0, coalesce(min(included_at)::DATE, DATE '2026-06-30') - delivery_time::DATE
    )::INT AS day
    FROM main_rows LEFT JOIN registrations USING (order_key, logger_key)
    WHERE delivery_time < '2026-07-01'
    GROUP BY order_key, logger_key, equipment, delivery_time
    HAVING count(item_id) = 0 OR count(included_at) > 0
), events AS (
    SELECT equipment, day,
        (SELECT count(*) FROM subjects s WHERE s.equipment = e.equipment AND s.day >= e.day)
            AS at_risk,
        count(*) AS registered
    FROM subjects e WHERE has_event GROUP BY equipment, day
)
SELECT *,
    product(1 - registered / at_risk) OVER (PARTITION BY equipment ORDER BY day) AS still_pending
FROM events
