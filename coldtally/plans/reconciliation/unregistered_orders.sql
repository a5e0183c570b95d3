SELECT order_key FROM pending WHERE equipment = 'Syos' AND order_key IS NOT NULL
EXCEPT
SELECT order_key FROM registrations
