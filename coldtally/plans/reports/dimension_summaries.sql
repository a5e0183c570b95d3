WITH counts AS (
    SELECT report, dimension, label, count(DISTINCT order_code) AS orders, count(*) AS loggers
    FROM (
        SELECT report, order_code,
            unnest(['state', 'mode', 'month', 'thermal', 'prefix']) AS dimension,
            unnest([state, mode_label, delivered_month, thermal_type, logger_prefix]) AS label
        FROM report_details
    )
    WHERE dimension <> 'prefix' OR report = 'outros' GROUP BY ALL
)
SELECT *, CASE WHEN dimension = 'month'
    THEN row_number() OVER (PARTITION BY report, dimension ORDER BY label DESC)
    ELSE row_number() OVER (PARTITION BY report, dimension ORDER BY loggers DESC, label)
END AS position
FROM counts
