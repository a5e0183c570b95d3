SELECT order_key, logger_key, true AS is_pending FROM pending_pairs
UNION
SELECT order_key, logger_key, false FROM registrations
