WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT unnest([order_key, filed_under]) AS order_key,
        unnest([filed_under, misfilings.order_key]) AS other
    FROM misfilings
), reach(order_key, reached) AS (
    SELECT order_key, order_key FROM links
    UNION
    SELECT reach.order_key, other FROM reach JOIN links ON links.order_key = reached
)
SELECT order_key, min(reached) AS group_key, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.order_key = reach.order_key) AS neighbours
FROM reach GROUP BY order_key
