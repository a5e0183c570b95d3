SELECT CASE WHEN NOT is_delivered THEN 'in_transit' WHEN delivered_at IS NULL THEN 'undated'
        ELSE delivered_month
    END AS folder,
    count(*) FILTER (role = 'before') AS rows_before,
    count(*) FILTER (role = 'removed') AS rows_removed,
    count(*) FILTER (role = 'added') AS rows_added,
    rows_before - rows_removed + rows_added AS rows_after,
    rows_removed + rows_added > 0 AS rewritten
FROM (
    SELECT 'before' AS role, * FROM shipments
    UNION ALL BY NAME
    SELECT 'removed' AS role, *
    FROM shipments SEMI JOIN newest_stage_changes USING (order_key, logger_key)
    UNION ALL BY NAME
    SELECT 'added' AS role, * FROM newest_stage_changes WHERE NOT is_deleted
)
GROUP BY folder
