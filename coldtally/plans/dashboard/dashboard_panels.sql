WITH shown AS (
    SELECT *, if(equipment = 'Outros', 'Syos', equipment) AS shown_equipment FROM filtered_stage
), marks AS (
    SELECT filter_id,
        unnest(['pending_equipment', 'pending_month', 'pending_thermal', 'pending_state']) AS panel,
        unnest([shown_equipment, delivered_month, thermal_type, state]) AS value,
        NULL::BOOLEAN AS is_on_time
    FROM shown WHERE status = 'pendente'
    UNION ALL
    SELECT filter_id, 'transit_equipment', shown_equipment, NULL
    FROM shown WHERE status = 'em_transito'
    UNION ALL
    SELECT filter_id, 'sla_month', delivered_month, is_on_time
    FROM filtered_sla WHERE equipment IN ('Ares', 'Ares com sonda')
), series AS (
    SELECT filter_id, panel, coalesce(nullif(value, ''), 'Sem categoria') AS label,
        count(*) AS total, sum(is_on_time::INT)::BIGINT AS on_time,
        sum((NOT is_on_time)::INT)::BIGINT AS late
    FROM marks GROUP BY ALL
)
SELECT *, row_number() OVER (
    PARTITION BY filter_id, panel
    ORDER BY if(panel = 'sla_month', 0, total) DESC, icu_sort_key(label, 'en'), label
) AS position
FROM series
