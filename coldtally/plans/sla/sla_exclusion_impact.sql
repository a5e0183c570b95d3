SELECT order_key, listed, count(item_id) AS removed_items,
    count(*) FILTER (NOT is_on_time) AS removed_late
FROM (SELECT order_key, count(*) AS listed FROM exclusions GROUP BY order_key)
LEFT JOIN timed_registrations USING (order_key)
GROUP BY ALL
