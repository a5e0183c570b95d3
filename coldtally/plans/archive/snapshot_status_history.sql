WITH runs AS (
    SELECT site_id, order_key, logger_key, status, min(page_no) AS first_no, count(*) AS pages
    FROM (
        SELECT *, page_no - row_number() OVER (
            PARTITION BY site_id, order_key, logger_key, status ORDER BY page_no
        ) AS run
        FROM page_statuses
    )
    GROUP BY site_id, order_key, logger_key, status, run
)
SELECT opening.page_id AS first_page_id, order_key, logger_key, runs.site_id, status,
    opening.saved_at AS valid_from, closing.saved_at AS valid_to, pages
FROM runs
JOIN readable_pages opening ON opening.site_id = runs.site_id AND opening.page_no = first_no
LEFT JOIN readable_pages closing
    ON closing.site_id = runs.site_id AND closing.page_no = first_no + pages
