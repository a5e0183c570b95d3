SELECT order_key, logger_key, count(*) AS registrations, min(included_at) AS first_included_at
FROM registry_only GROUP BY ALL
