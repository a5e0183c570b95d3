SELECT page_id, is_whole, CASE
    WHEN rest IS NULL THEN 'no_marker'
    WHEN NOT starts_with(rest, '{') THEN 'no_brace'
    WHEN block IS NULL THEN 'never_closed'
    WHEN substr(rest, block_length + 1, 1) <> ';' THEN 'no_terminator'
    ELSE 'none'
END AS payload_fault, is_readable
FROM judged_pages
