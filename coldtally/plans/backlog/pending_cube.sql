SELECT grouping(p.equipment, p.mode_label, p.thermal_type, p.state, p.delivered_month)::INT
        AS rolled_up,
    coalesce(p.equipment, 'Todos') AS equipment, coalesce(p.mode_label, 'Todos') AS mode_label,
    coalesce(p.thermal_type, 'Todos') AS thermal_type, coalesce(p.state, 'Todos') AS state,
    coalesce(p.delivered_month, 'Todos') AS delivered_month,
    count(*) AS loggers, count(DISTINCT coalesce(order_code, '')) AS orders
FROM (SELECT * REPLACE (coalesce(state, '') AS state) FROM pending) p
GROUP BY CUBE (p.equipment, p.mode_label, p.thermal_type, p.state, p.delivered_month)
HAVING count(*) > 0
