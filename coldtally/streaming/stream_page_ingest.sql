SELECT site_id, pages, rejected, page_id, saved_at, len(stage) AS stage_records,
    len(list_filter(stage, lambda r: (r ->> 'status') = 'pendente')) AS pending
FROM (
    SELECT site_id, count(*) AS pages, count(*) FILTER (NOT (is_whole AND is_readable)) AS rejected
    FROM judged_pages GROUP BY site_id
) LEFT JOIN (
    FROM readable_pages WHERE is_whole QUALIFY page_no = max(page_no) OVER (PARTITION BY site_id)
) USING (site_id)
