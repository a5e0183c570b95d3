SELECT order_key, logger_key, site_id, equipment, count(*) OVER stratum AS group_pairs,
    row_number() OVER (stratum ORDER BY order_key, logger_key) AS place
FROM pending_pairs WINDOW stratum AS (PARTITION BY site_id, equipment)
