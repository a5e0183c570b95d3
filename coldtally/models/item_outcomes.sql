SELECT site_id::TEXT AS site, coalesce(client, '') AS client, is_on_time::INT AS on_time
FROM sla_items
