SELECT filter_id, order_code, logger, state, status, equipment, mode_label, thermal_type, stage_date
FROM filtered_stage
