SELECT site_id, order_code, logger, CASE
    WHEN NOT has_pair THEN 'blank_key'
    WHEN EXISTS (
        FROM registrations r
        WHERE upper(r.order_key) = upper(p.order_key) AND upper(r.logger_key) = upper(p.logger_key)
    ) THEN 'case_mismatch'
    WHEN NOT EXISTS (FROM coded_orders o WHERE o.order_key = p.order_key) THEN 'order_unknown'
    WHEN NOT EXISTS (FROM registrations r WHERE r.order_key = p.order_key) THEN 'order_empty'
    WHEN NOT EXISTS (FROM serial_devices d WHERE d.logger_key = p.logger_key) THEN 'device_unknown'
    ELSE 'pair_missing'
END AS cause
FROM pending p
