SELECT equipment, delivered_month,
    list_sort(list(epoch(included_at - delivery_time) / 3600)) AS hours
FROM sla_items WHERE days IS NOT NULL GROUP BY ALL
