WITH uses AS (
    SELECT equipment, collected_at::DATE AS day, logger_key FROM shipments
    WHERE day IS NOT NULL AND logger_key IS NOT NULL
)
SELECT equipment, d.day, stage_rows, count(DISTINCT logger_key) AS fleet
FROM (SELECT equipment, day, count(*) AS stage_rows FROM uses GROUP BY ALL) d
JOIN uses USING (equipment)
WHERE uses.day BETWEEN d.day - 29 AND d.day GROUP BY ALL
