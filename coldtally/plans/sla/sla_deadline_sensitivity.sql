WITH delays AS (
    SELECT equipment, 'calendar' AS clock, days AS delay FROM sla_items
    UNION ALL
    SELECT equipment, 'weekdays', len(list_filter(
        generate_series(1, days), lambda n: isodow(delivery_time::DATE + n::INT) <= 5
    ))
    FROM sla_items
)
SELECT equipment, clock, deadline, count(*) AS total,
    count(*) FILTER (delay <= deadline) AS on_time,
    100 * on_time / total AS on_time_pct
FROM (SELECT *, unnest(generate_series(0, 10))::INT AS deadline FROM delays)
GROUP BY equipment, clock, deadline
