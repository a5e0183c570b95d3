SELECT *, count(*) OVER (PARTITION BY order_key, logger_key) AS matches FROM misfilings
QUALIFY row_number() OVER (PARTITION BY order_key, logger_key ORDER BY abs(days_apart), item_id) = 1
