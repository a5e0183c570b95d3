SELECT filter_id, item_id, order_key, logger_key, coalesce(client, '') AS client,
    delivery_time::DATE AS delivered_date, if(is_on_time, 'dentro', 'fora') AS status_sla
FROM filtered_sla
