SELECT site_id, if(page_id IS NULL, 'banco', 'html') AS source,
    if(page_id IS NULL, '01/07/2026 00:00 (banco)', coalesce(payload ->> 'generatedAt', ''))
        AS generated_at,
    (SELECT count(*) FROM listed_rows r WHERE r.site_id = sites.site_id) AS row_count
FROM (SELECT site_id FROM shipment_stage UNION SELECT site_id FROM dashboard_pages) sites
LEFT JOIN (FROM readable_pages SEMI JOIN current_pages USING (page_id)) USING (site_id)
