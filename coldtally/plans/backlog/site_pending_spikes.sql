WITH weeks AS (
    SELECT site_id, date_trunc('week', delivery_time)::DATE AS week, count(*) AS delivered_rows,
        count(*) FILTER (status = 'pendente') AS pending_rows
    FROM shipments WHERE delivery_time IS NOT NULL GROUP BY ALL
)
SELECT w.site_id, w.week, w.delivered_rows, w.pending_rows,
    w.pending_rows / w.delivered_rows AS pending_rate,
    sum(o.pending_rows) / sum(o.delivered_rows) AS usual_rate
FROM weeks w JOIN weeks o ON o.site_id = w.site_id AND o.week <> w.week
WHERE w.delivered_rows >= 10 AND 2 * w.pending_rows >= w.delivered_rows
GROUP BY w.site_id, w.week, w.delivered_rows, w.pending_rows
HAVING w.pending_rows * sum(o.delivered_rows) >= 2 * sum(o.pending_rows) * w.delivered_rows
