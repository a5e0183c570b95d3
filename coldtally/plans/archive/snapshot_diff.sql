SELECT page.page_id, order_key, logger_key, page.site_id, earlier.page_id AS previous_page_id,
    CASE WHEN old_status IS NULL THEN 'added' WHEN new_status IS NULL THEN 'removed'
        ELSE 'status_changed'
    END AS change_kind, old_status, new_status
FROM (
    SELECT site_id, page_no + 1 AS page_no, order_key, logger_key, status AS old_status
    FROM page_statuses
)
FULL JOIN (SELECT * RENAME (status AS new_status) FROM page_statuses)
    USING (site_id, page_no, order_key, logger_key)
JOIN readable_pages page USING (site_id, page_no)
JOIN readable_pages earlier ON earlier.site_id = page.site_id AND earlier.page_no = page.page_no - 1
WHERE old_status IS DISTINCT FROM new_status
