WITH of_stage AS (
    SELECT filter_id,
        count(*) FILTER (s.status = 'inserido') AS registered_rows,
        count(*) FILTER (s.status = 'pendente') AS pending_rows,
        count(*) FILTER (s.status = 'em_transito') AS transit_rows,
        count(DISTINCT coalesce(order_code, '')) FILTER (s.status = 'pendente') AS pending_orders
    FROM dashboard_filters LEFT JOIN filtered_stage s USING (filter_id) GROUP BY filter_id
), of_sla AS (
    SELECT filter_id, count(item_id) AS sla_items, count(*) FILTER (is_on_time) AS on_time
    FROM dashboard_filters LEFT JOIN filtered_sla USING (filter_id) GROUP BY filter_id
)
SELECT *, 100 * on_time / nullif(sla_items, 0) AS on_time_pct
FROM of_stage JOIN of_sla USING (filter_id)
