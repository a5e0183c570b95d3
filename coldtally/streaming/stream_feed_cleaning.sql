SELECT DISTINCT change_id, order_key, logger_key,
    trunc(epoch(received_at - changed_at))::BIGINT AS lag_seconds,
    CASE WHEN NOT has_pair THEN 'no_key' WHEN lag_seconds > 172800 THEN 'late' ELSE 'accepted'
    END AS route
FROM stage_feed
