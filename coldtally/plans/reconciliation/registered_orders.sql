SELECT DISTINCT order_key FROM registrations
