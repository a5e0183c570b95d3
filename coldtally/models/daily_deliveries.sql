SELECT state, delivery_time::DATE AS day, count(*) AS deliveries FROM shipments GROUP BY ALL
