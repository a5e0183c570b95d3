WITH owners AS (
    SELECT order_key, nullif(trim(client, (FROM white_space)), '') AS owner FROM coded_orders
    QUALIFY id = min(id) OVER (PARTITION BY order_key)
), owned_pairs AS (
    SELECT coalesce(owner, 'Sem categoria') AS owner, order_key, logger_key, status
    FROM main_rows LEFT JOIN owners USING (order_key) WHERE is_delivered
)
SELECT owner AS client, count(DISTINCT order_key) AS orders,
    count(DISTINCT (order_key, logger_key)) AS delivered_pairs,
    count(*) FILTER (p.status = 'pendente') AS pending_pairs,
    count(item_id) AS sla_items, count(*) FILTER (is_on_time) AS on_time,
    100 * on_time / nullif(count(item_id), 0) AS on_time_pct, median(days::DOUBLE) AS median_days
FROM owned_pairs p LEFT JOIN sla_items i USING (order_key, logger_key)
GROUP BY owner
