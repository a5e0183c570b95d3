FROM (
    SELECT site_id, unnest([1, 2, 3, 4]) AS sheet_no,
        unnest(['Analitico completo', 'Resumo por pedido', 'Resumo por UF', 'Sem data entrega'])
            AS sheet_name,
        unnest([
            count(*), count(DISTINCT coalesce(order_code, '')), count(DISTINCT coalesce(state, '')),
            count(*) - count(delivery_time)
        ]) AS row_count,
        unnest([count(*), count(*), count(*), count(*) - count(delivery_time)]) AS loggers,
        'site_' || site_id || '.xlsx' AS file_name
    FROM pending GROUP BY site_id
)
WHERE row_count > 0
