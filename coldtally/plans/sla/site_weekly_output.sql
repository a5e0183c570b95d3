WITH weeks AS (
    SELECT site_id, date_trunc('week', included_at)::DATE AS week, count(*) AS items,
        count(*) FILTER (is_on_time) AS on_time
    FROM sla_items WHERE included_at IS NOT NULL GROUP BY ALL
)
SELECT *,
    items - coalesce((
        SELECT items FROM weeks e WHERE e.site_id = w.site_id AND e.week = w.week - 7
    ), 0) AS items_change,
    (
        SELECT sum(on_time) / sum(items) FROM weeks e
        WHERE e.site_id = w.site_id AND e.week BETWEEN w.week - 21 AND w.week
    ) AS rolling_rate,
    rank() OVER (PARTITION BY week ORDER BY on_time DESC) AS week_rank
FROM weeks w
