WITH spans AS (
    SELECT equipment, delivery_time::DATE AS opens, CASE
        WHEN count(included_at) > 0 THEN greatest(opens, min(included_at)::DATE)
        WHEN count(item_id) > 0 THEN opens
    END AS closes
    FROM main_rows LEFT JOIN registrations USING (order_key, logger_key)
    WHERE delivery_time IS NOT NULL GROUP BY order_key, logger_key, equipment, delivery_time
), calendar AS (
    SELECT equipment,
        unnest(generate_series(DATE '2025-11-01', DATE '2026-06-30', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT equipment FROM spans)
)
SELECT equipment, day, count(*) FILTER (opens = day) AS opened,
    count(*) FILTER (closes = day) AS closed,
    count(*) FILTER (opens <= day AND (closes IS NULL OR closes > day)) AS backlog
FROM calendar JOIN spans USING (equipment) GROUP BY equipment, day
