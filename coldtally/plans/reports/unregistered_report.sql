SELECT order_code, logger, state, mode_label, packaging, thermal_range, thermal_type, equipment,
    status, collected_time, delivered_time, collected_date, delivered_date, collected_month,
    delivered_month, pair_key, 'Sim' AS order_unregistered, order_pending, position
FROM report_details WHERE report = 'unregistered'
