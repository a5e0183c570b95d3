SELECT site_id, equipment, CASE
    WHEN age IS NULL THEN 'undated' WHEN age < 0 THEN 'future' WHEN age <= 2 THEN '0-2'
    WHEN age <= 7 THEN '3-7' WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90' ELSE '91+'
END AS age_band, count(*) AS loggers, count(DISTINCT order_key) AS orders, max(age) AS max_age
FROM (SELECT *, (DATE '2026-07-01' - delivery_time::DATE)::INT AS age FROM pending)
GROUP BY ALL
