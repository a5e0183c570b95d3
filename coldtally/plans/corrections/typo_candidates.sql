SELECT *, count(*) OVER (PARTITION BY order_key, stage_logger) = 1
    AND count(*) OVER (PARTITION BY order_key, registry_logger) = 1 AS unambiguous
FROM near_serials
