WITH trips AS (FROM main_rows WHERE delivery_time > collected_at)
SELECT logger_key, t.order_key, t.collected_at, t.delivered_at, count(*) AS overlap_count
FROM trips t JOIN trips other USING (logger_key)
WHERE other.order_key <> t.order_key
    AND t.collected_at < other.delivered_at AND other.collected_at < t.delivered_at
GROUP BY ALL
