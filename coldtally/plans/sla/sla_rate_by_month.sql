SELECT coalesce(nullif(delivered_month, ''), 'Sem categoria') AS label, count(*) AS total,
    count(*) FILTER (is_on_time) AS on_time, 100 * on_time / total AS on_time_pct
FROM sla_items WHERE equipment IN ('Ares', 'Ares com sonda') GROUP BY label
