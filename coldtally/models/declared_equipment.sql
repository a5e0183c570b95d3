SELECT logger_key, first(declared ORDER BY declared IS NULL, stage_rows DESC, declared) AS declared,
    coalesce(min(first_seen) >= '2026-05-01', false) AS held_out
FROM (
    SELECT logger_key, nullif(declared_equipment, '') AS declared, count(*) AS stage_rows,
        min(collected_at) AS first_seen
    FROM shipments WHERE logger_key IS NOT NULL GROUP BY ALL
)
GROUP BY logger_key
