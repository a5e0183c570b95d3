WITH newest AS (
    FROM readable_pages QUALIFY page_no = max(page_no) OVER (PARTITION BY site_id)
), records AS (
    SELECT site_id, is_sla, r ->> 'status' AS status, r ->> 'modal' AS mode_label,
        r ->> 'equipamento' AS equipment, r ->> 'tipo_termico' AS thermal_type, r ->> 'uf' AS state,
        r ->> 'mes_entrega' AS month, coalesce(r ->> 'status_sla', '') = 'dentro' AS is_on_time,
        concat(r ->> 'pedido', ' ', r ->> 'logger', if(is_sla, concat(' ', r ->> 'cliente'), ''))
            AS searched,
        list_any_value(list_transform(
            [r ->> 'data_entrega', if(is_sla, NULL, r ->> 'data_coleta')],
            lambda written: CASE WHEN regexp_full_match(left(written, 10), '\d{4}-\d\d?-\d\d?')
                THEN try_cast(left(written, 10) AS DATE)
            END
        )) AS day
    FROM (
        SELECT site_id, false AS is_sla, unnest(stage) AS r FROM newest
        UNION ALL
        SELECT site_id, true, unnest(sla) FROM newest
    )
), shown AS (
    SELECT filter_id, r.*, if(r.equipment = 'Outros', 'Syos', r.equipment) AS shown_equipment
    FROM records r JOIN searches f
        ON (date_start IS NULL OR day >= date_start)
        AND (date_end IS NULL OR day IS NULL OR day <= date_end)
        AND coalesce(f.mode_label, 'Todos') IN ('Todos', r.mode_label)
        AND coalesce(f.equipment, 'Todos') IN ('Todos', r.equipment)
        AND contains(upper(searched), wanted)
        AND (is_sla OR coalesce(f.status, 'Todos') IN ('Todos', r.status)
            AND coalesce(f.thermal_type, 'Todos') IN ('Todos', r.thermal_type)
            AND coalesce(f.state, 'Todos') IN ('Todos', r.state))
), marks AS (
    SELECT site_id, filter_id,
        unnest(['pending_equipment', 'pending_month', 'pending_thermal', 'pending_state']) AS panel,
        unnest([shown_equipment, month, thermal_type, state]) AS value, NULL::BOOLEAN AS is_on_time
    FROM shown WHERE NOT is_sla AND status = 'pendente'
    UNION ALL
    SELECT site_id, filter_id, 'transit_equipment', shown_equipment, NULL
    FROM shown WHERE NOT is_sla AND status = 'em_transito'
    UNION ALL
    SELECT site_id, filter_id, 'sla_month', month, is_on_time
    FROM shown WHERE is_sla AND equipment IN ('Ares', 'Ares com sonda')
), series AS (
    SELECT site_id, filter_id, panel, coalesce(nullif(value, ''), 'Sem categoria') AS label,
        count(*) AS total, sum(is_on_time::INT)::BIGINT AS on_time,
        sum((NOT is_on_time)::INT)::BIGINT AS late
    FROM marks GROUP BY ALL
)
SELECT *, row_number() OVER (
    PARTITION BY site_id, filter_id, panel
    ORDER BY if(panel = 'sla_month', 0, total) DESC, icu_sort_key(label, 'en'), label
) AS position
FROM series
