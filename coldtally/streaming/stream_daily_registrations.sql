SELECT day, equipment, count(*) AS registrations, min(included_at) AS first_at,
    max(included_at) AS last_at
FROM (
    SELECT included_at, included_at::DATE AS day, coalesce((
        SELECT arg_min(rule_label, rule_id) FROM label_rules
        WHERE rule_kind = 'equipment' AND starts_with(upper(logger_key), rule_prefix)
    ), 'Outros') AS equipment
    FROM registrations WHERE included_at IS NOT NULL
)
GROUP BY day, equipment
