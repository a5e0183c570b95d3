WITH merged_pairs AS (
    SELECT order_key, logger_key, is_delivered
    FROM main_rows ANTI JOIN newest_stage_changes USING (order_key, logger_key)
    UNION ALL
    SELECT order_key, logger_key, is_delivered FROM newest_stage_changes WHERE NOT is_deleted
), restated AS (
    SELECT order_key, logger_key, CASE
        WHEN NOT is_delivered THEN 'em_transito'
        WHEN r.order_key IS NOT NULL THEN 'inserido'
        ELSE 'pendente'
    END AS new_status
    FROM merged_pairs LEFT JOIN merged_registrations r USING (order_key, logger_key)
)
SELECT order_key, logger_key, status AS old_status, new_status
FROM main_rows FULL JOIN restated USING (order_key, logger_key)
WHERE status IS DISTINCT FROM new_status
