SELECT equipment, scope, order_code, row_count, state, modes, packagings, thermal_types,
    list_min(collected_texts) AS collected_min, list_max(collected_texts) AS collected_max,
    coalesce(list_min(delivered_texts), '') AS delivered_min,
    coalesce(list_max(delivered_texts), '') AS delivered_max, loggers,
    row_number() OVER (
        PARTITION BY equipment, scope ORDER BY list_max(delivered_texts) DESC, order_code
    ) AS position
FROM report_orders WHERE report <> 'unregistered'
