WITH RECURSIVE queue AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY order_key ORDER BY distance, stage_logger, registry_logger
    ) AS turn
    FROM near_serials
), walk(order_key, turn, accepted, stage_taken, registry_taken) AS (
    SELECT order_key, turn, true, [stage_logger], [registry_logger] FROM queue WHERE turn = 1
    UNION ALL
    SELECT q.order_key, q.turn,
        stage_logger NOT IN stage_taken AND registry_logger NOT IN registry_taken AS is_free,
        if(is_free, list_append(stage_taken, stage_logger), stage_taken),
        if(is_free, list_append(registry_taken, registry_logger), registry_taken)
    FROM walk w JOIN queue q ON q.order_key = w.order_key AND q.turn = w.turn + 1
)
SELECT order_key, stage_logger, registry_logger, distance
FROM queue JOIN walk USING (order_key, turn) WHERE accepted
