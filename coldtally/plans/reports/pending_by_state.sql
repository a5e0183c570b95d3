SELECT state, count(DISTINCT order_code) AS orders, count(*) AS loggers
FROM report_details WHERE report = 'syos' GROUP BY state
