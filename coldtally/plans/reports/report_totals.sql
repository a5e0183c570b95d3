SELECT report,
    count(DISTINCT coalesce(if(report = 'unregistered', order_key, order_code), '')) AS orders,
    count(*) AS loggers
FROM report_rows GROUP BY report
