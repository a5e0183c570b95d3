SELECT order_code, row_count, state, modes, packagings, thermal_types,
    collected_min, collected_max, delivered_min, delivered_max, loggers,
    row_number() OVER (ORDER BY last_collected DESC, order_code) AS position
FROM report_orders WHERE report = 'unregistered' AND scope = 'all'
