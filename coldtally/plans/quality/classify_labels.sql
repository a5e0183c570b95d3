WITH raw_values AS (
    SELECT rule_kind, coalesce(value, '') AS raw_value, count(*) AS stage_rows
    FROM (
        SELECT unnest(['equipment', 'thermal', 'mode']) AS rule_kind,
            unnest([logger, thermal_range, transport_mode]) AS value
        FROM shipment_stage
    )
    GROUP BY ALL
)
SELECT v.rule_kind, raw_value, min(rule_id) AS rule_id,
    coalesce(arg_min(rule_label, rule_id), if(v.rule_kind = 'equipment', 'Outros', '')) AS label,
    stage_rows
FROM (SELECT *, upper(trim(raw_value, (FROM white_space))) AS cleaned FROM raw_values) v
LEFT JOIN label_rules r ON r.rule_kind = v.rule_kind AND starts_with(cleaned, rule_prefix)
GROUP BY v.rule_kind, raw_value, stage_rows
