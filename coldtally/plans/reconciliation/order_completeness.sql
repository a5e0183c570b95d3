SELECT order_key,
    count(*) FILTER (status = 'inserido') AS registered_pairs,
    count(*) FILTER (status = 'pendente') AS pending_pairs,
    count(*) FILTER (status = 'em_transito') AS transit_pairs,
    count(*) FILTER (status = 'extra') AS extra_pairs,
    CASE WHEN extra_pairs = count(*) THEN 'registry_only'
        WHEN registered_pairs + pending_pairs = 0 THEN 'in_transit'
        WHEN pending_pairs = 0 THEN 'complete'
        WHEN registered_pairs = 0 THEN 'nothing_matched'
        ELSE 'incomplete'
    END AS grade
FROM (
    SELECT order_key, logger_key, status FROM main_rows
    UNION
    SELECT order_key, logger_key, 'extra' FROM registry_only
)
GROUP BY order_key
