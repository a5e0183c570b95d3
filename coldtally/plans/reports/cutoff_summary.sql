SELECT lines.equipment, lines.position, label, count(DISTINCT order_code) AS orders,
    count(order_code) AS loggers
FROM (
    SELECT equipment, unnest([1, 2, 3, 4]) AS position,
        unnest(['Antes de 27/05/2026', 'A partir de 27/05/2026', 'Sem data de entrega', 'Total'])
            AS label,
        unnest(['before', 'after', 'undated', 'any']) AS wanted
    FROM (VALUES ('Syos'), ('Outros')) AS kinds(equipment)
) lines
LEFT JOIN report_details d ON d.report = lower(lines.equipment) AND wanted IN ('any', bucket)
GROUP BY ALL
