WITH sizes AS (
    SELECT report, unnest([
        (1, 'Entrega antes 27-05-2026', count(*) FILTER (bucket = 'before')),
        (2, 'Entrega apos 27-05-2026', count(*) FILTER (bucket = 'after')),
        (3, 'Resumo corte entrega', 4),
        (4, 'Resumo pedidos antes', count(DISTINCT order_code) FILTER (bucket = 'before')),
        (5, 'Resumo pedidos apos', count(DISTINCT order_code) FILTER (bucket = 'after')),
        (6, 'Analitico completo', count(bucket)),
        (7, 'Resumo por pedido', count(DISTINCT order_code)),
        (8, 'Resumo por prefixo', count(DISTINCT logger_prefix)),
        (9, 'Resumo por UF', count(DISTINCT state)),
        (10, 'Resumo por modal', count(DISTINCT mode_label)),
        (11, 'Resumo por mes entrega', count(DISTINCT delivered_month)),
        (12, 'Resumo tipo termico', count(DISTINCT thermal_type)),
        (13, 'Sem data entrega', count(*) FILTER (bucket = 'undated'))
    ]::STRUCT(place INT, table_name TEXT, row_count BIGINT)[], recursive := true)
    FROM (VALUES ('syos'), ('outros'), ('unregistered')) AS reports(report)
    LEFT JOIN report_details USING (report)
    GROUP BY report
)
SELECT report, (row_number() OVER (PARTITION BY report ORDER BY place))::INT AS position,
    table_name, row_count
FROM sizes
WHERE (place <> 8 OR report = 'outros') AND (place <> 13 OR row_count > 0)
    AND (report <> 'unregistered' OR place BETWEEN 6 AND 12)
