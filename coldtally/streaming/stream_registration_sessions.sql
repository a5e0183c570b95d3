WITH paused AS (
    SELECT *, included_at - lag(included_at) OVER (PARTITION BY fk_order ORDER BY included_at)
        > INTERVAL 30 MINUTE AS after_pause
    FROM registry_items WHERE fk_order IS NOT NULL AND included_at IS NOT NULL
)
SELECT fk_order, min(included_at) AS started_at, max(included_at) AS ended_at, count(*) AS items,
    count(*) - count(fk_device) AS without_device
FROM (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY fk_order ORDER BY included_at) AS sitting
    FROM paused
)
GROUP BY fk_order, sitting
