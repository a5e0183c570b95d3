WITH scoped AS (
    SELECT 'all' AS scope, * FROM sla_items
    UNION ALL
    SELECT 'ares', * FROM sla_items WHERE equipment IN ('Ares', 'Ares com sonda')
), counts AS (
    SELECT scope, field, coalesce(nullif(value, ''), 'Sem categoria') AS label, count(*) AS total,
        count(*) FILTER (is_on_time) AS dentro, count(*) FILTER (NOT is_on_time) AS fora
    FROM (
        SELECT scope, is_on_time,
            unnest(['equipment', 'mode_label', 'delivered_month', 'client']) AS field,
            unnest([
                if(equipment = 'Outros', 'Syos', equipment), mode_label, delivered_month, client
            ]) AS value
        FROM scoped
    )
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY scope, field ORDER BY icu_sort_key(label, 'en'), label)
    AS position
FROM counts
