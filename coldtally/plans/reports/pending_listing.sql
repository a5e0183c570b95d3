SELECT *,
    rank() OVER (PARTITION BY site_id ORDER BY collected_date DESC, order_code, logger) AS position
FROM listed_rows
