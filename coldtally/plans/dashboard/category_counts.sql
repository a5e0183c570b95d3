WITH counts AS (
    SELECT status, field, coalesce(nullif(value, ''), 'Sem categoria') AS label, count(*) AS total
    FROM (
        SELECT status, unnest([
            'equipment', 'mode_label', 'thermal_type', 'delivered_month', 'state', 'packaging',
            'thermal_range'
        ]) AS field, unnest([
            if(equipment = 'Outros', 'Syos', equipment), mode_label, thermal_type, delivered_month,
            state, packaging, thermal_range
        ]) AS value
        FROM shipments
    )
    GROUP BY ALL
)
SELECT *, row_number() OVER (
    PARTITION BY status, field ORDER BY total DESC, icu_sort_key(label, 'en'), label
) AS position
FROM counts
