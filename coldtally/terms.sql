-- The terms that the jobs' SQL definitions share, for DuckDB.
WITH RECURSIVE
white_space AS (
    SELECT string_agg(chr(code::INT), '') FROM range(1, 12289) AS points(code)
    WHERE regexp_matches(chr(code::INT), '[\pZ\t-\r\x85]')
),

-- Stage rows and stage changes, with their pair, delivery time and labels.
keyed_rows AS (
    SELECT *,
        nullif(trim(order_code, (FROM white_space)), '') AS order_key,
        nullif(trim(logger, (FROM white_space)), '') AS logger_key,
        CASE WHEN is_delivered THEN delivered_at END AS delivery_time,
        upper(trim(thermal_range, (FROM white_space))) AS thermal_text,
        upper(trim(transport_mode, (FROM white_space))) AS mode_text
    FROM (FROM shipment_stage UNION ALL BY NAME FROM stage_changes)
),
labelled_rows AS (
    SELECT *,
        coalesce(nullif(declared_equipment, ''), (
            SELECT arg_min(rule_label, rule_id) FROM label_rules
            WHERE rule_kind = 'equipment' AND starts_with(upper(logger_key), rule_prefix)
        ), 'Outros') AS equipment,
        coalesce((
            SELECT arg_min(rule_label, rule_id) FROM label_rules
            WHERE rule_kind = 'thermal' AND starts_with(thermal_text, rule_prefix)
        ), '') AS thermal_type,
        coalesce((
            SELECT arg_min(rule_label, rule_id) FROM label_rules
            WHERE rule_kind = 'mode' AND starts_with(mode_text, rule_prefix)
        ), '') AS mode_label,
        coalesce(strftime(collected_at, '%Y-%m'), '') AS collected_month,
        coalesce(strftime(delivery_time, '%Y-%m'), '') AS delivered_month,
        order_key IS NOT NULL AND logger_key IS NOT NULL AS has_pair
    FROM keyed_rows
),

-- The registry.
coded_orders AS (
    SELECT id, client, nullif(trim(order_code, (FROM white_space)), '') AS order_key
    FROM registry_orders
),
serial_devices AS (
    SELECT id, nullif(trim(serial_number, (FROM white_space)), '') AS logger_key
    FROM registry_devices
),
registrations AS (
    SELECT i.id AS item_id, order_key, logger_key, client, included_at
    FROM registry_items i
    JOIN coded_orders o ON o.id = fk_order
    JOIN serial_devices d ON d.id = fk_device
    WHERE order_key IS NOT NULL AND logger_key IS NOT NULL
),
exclusions AS (
    SELECT trim(order_code, (FROM white_space)) AS order_key FROM sla_exclusions
    WHERE trim(order_code, (FROM white_space)) <> ''
),

-- The reconciliation.
shipments AS (
    SELECT *, CASE
        WHEN NOT is_delivered THEN 'em_transito'
        WHEN EXISTS (
            FROM registrations r WHERE r.order_key = s.order_key AND r.logger_key = s.logger_key
        ) THEN 'inserido'
        ELSE 'pendente'
    END AS status
    FROM labelled_rows s WHERE change_id IS NULL
),
pending AS (FROM shipments WHERE status = 'pendente'),
main_rows AS (
    FROM shipments WHERE has_pair
    QUALIFY row_number() OVER (
        PARTITION BY order_key, logger_key
        ORDER BY is_delivered DESC, delivered_at DESC, collected_at DESC, order_code DESC,
            logger DESC, site_id DESC, state DESC, packaging DESC, thermal_range DESC,
            transport_mode DESC, declared_equipment DESC
    ) = 1
),
pending_pairs AS (FROM main_rows WHERE status = 'pendente'),
registry_only AS (FROM registrations ANTI JOIN shipments USING (order_key, logger_key)),
timed_registrations AS (
    SELECT *, (included_at::DATE - delivery_time::DATE)::INT AS days,
        coalesce(days <= 2, false) AS is_on_time
    FROM registrations JOIN main_rows USING (order_key, logger_key) WHERE is_delivered
),
sla_items AS (FROM timed_registrations ANTI JOIN exclusions USING (order_key)),

-- The three reports.
report_rows AS (
    SELECT lower(equipment) AS report, * FROM pending WHERE equipment IN ('Syos', 'Outros')
    UNION ALL
    SELECT 'unregistered', * FROM pending ANTI JOIN registrations USING (order_key)
    WHERE equipment = 'Syos'
),
report_details AS (
    SELECT report, collected_at, delivery_time, r.logger AS stored_logger,
        coalesce(r.order_code, '') AS order_code, coalesce(r.logger, '') AS logger,
        upper(left(coalesce(r.logger, ''), 2)) AS logger_prefix,
        coalesce(state, '') AS state, mode_label, coalesce(packaging, '') AS packaging,
        coalesce(thermal_range, '') AS thermal_range, thermal_type, equipment, status,
        coalesce(strftime(collected_at, '%d/%m/%Y %H:%M'), '') AS collected_time,
        coalesce(strftime(delivery_time, '%d/%m/%Y %H:%M'), '') AS delivered_time,
        coalesce(strftime(collected_at, '%d/%m/%Y'), '') AS collected_date,
        coalesce(strftime(delivery_time, '%d/%m/%Y'), '') AS delivered_date,
        collected_month, delivered_month,
        coalesce(order_key || '+' || logger_key, '') AS pair_key,
        CASE WHEN r.order_code IS NOT NULL
            THEN count(r.logger) OVER (PARTITION BY report, r.order_code)
        END AS order_pending,
        CASE WHEN delivery_time < '2026-05-27' THEN 'before'
            WHEN delivery_time >= '2026-05-27' THEN 'after' ELSE 'undated'
        END AS bucket,
        rank() OVER (
            PARTITION BY report ORDER BY collected_at DESC, r.order_code, r.logger
        ) AS position
    FROM report_rows r
),
listed_values AS (
    SELECT *, CASE WHEN lower(packaging) <> 'nan'
        THEN nullif(trim(packaging, (FROM white_space)), '')
    END AS listed_packaging, trim(state, (FROM white_space)) <> '' AS has_state
    FROM report_details
),
report_orders AS (
    SELECT report, equipment, scope, order_code, count(*) AS row_count,
        coalesce(
            first(state ORDER BY collected_at DESC, stored_logger, state) FILTER (has_state), ''
        ) AS state,
        coalesce(string_agg(DISTINCT mode_label, ', ' ORDER BY mode_label)
            FILTER (mode_label <> ''), '') AS modes,
        coalesce(string_agg(DISTINCT listed_packaging, ', ' ORDER BY listed_packaging), '')
            AS packagings,
        coalesce(string_agg(DISTINCT thermal_type, ', ' ORDER BY thermal_type)
            FILTER (thermal_type <> ''), '') AS thermal_types,
        coalesce(arg_min(collected_date, collected_at), '') AS collected_min,
        coalesce(arg_max(collected_date, collected_at), '') AS collected_max,
        coalesce(arg_min(delivered_date, delivery_time), '') AS delivered_min,
        coalesce(arg_max(delivered_date, delivery_time), '') AS delivered_max,
        string_agg(logger, ', ' ORDER BY logger) AS loggers,
        max(collected_at::DATE) AS last_collected, max(delivery_time::DATE) AS last_delivered,
        list(collected_date) AS collected_texts,
        list(nullif(delivered_date, '')) AS delivered_texts
    FROM listed_values
    JOIN (VALUES ('all'), ('before'), ('after')) AS scopes(scope) ON scope IN ('all', bucket)
    GROUP BY report, equipment, scope, order_code
),

-- Saved filters.
searches AS (
    SELECT *, upper(trim(coalesce(search_text, ''), (FROM white_space))) AS wanted
    FROM dashboard_filters
),
filtered_stage AS (
    SELECT filter_id, s.*
    FROM (SELECT *, coalesce(delivery_time, collected_at)::DATE AS stage_date FROM shipments) s
    JOIN searches f
        ON (date_start IS NULL OR stage_date >= date_start)
        AND (date_end IS NULL OR stage_date IS NULL OR stage_date <= date_end)
        AND coalesce(f.status, 'Todos') IN ('Todos', s.status)
        AND coalesce(f.mode_label, 'Todos') IN ('Todos', s.mode_label)
        AND coalesce(f.equipment, 'Todos') IN ('Todos', s.equipment)
        AND coalesce(f.thermal_type, 'Todos') IN ('Todos', s.thermal_type)
        AND coalesce(f.state, 'Todos') IN ('Todos', s.state)
        AND contains(upper(concat(order_code, ' ', logger)), wanted)
),
filtered_sla AS (
    SELECT filter_id, s.* FROM sla_items s JOIN searches f
        ON (date_start IS NULL OR delivery_time::DATE >= date_start)
        AND (date_end IS NULL OR delivery_time IS NULL OR delivery_time::DATE <= date_end)
        AND coalesce(f.mode_label, 'Todos') IN ('Todos', s.mode_label)
        AND coalesce(f.equipment, 'Todos') IN ('Todos', s.equipment)
        AND contains(upper(concat(order_key, ' ', logger_key, ' ', client)), wanted)
),

-- Saved pages. What follows the marker is cut into strings, braces and the text between them.
page_texts AS (
    SELECT *, CASE WHEN contains(html, 'const DATA = ')
        THEN substr(html, strpos(html, 'const DATA = ') + 13)
    END AS rest, coalesce(
        contains(html, 'const DATA = ') AND contains(html, 'const stage')
        AND contains(html, 'function render') AND contains(html, '</script>')
        AND ends_with(trim(html, (FROM white_space)), '</html>'), false
    ) AS is_whole
    FROM dashboard_pages
),
page_tokens AS (
    SELECT *, sum((token = '{')::INT - (token = '}')::INT)
        OVER (PARTITION BY page_id ORDER BY token_no) AS depth
    FROM (
        SELECT page_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no
        FROM (
            SELECT page_id,
                regexp_extract_all(rest, '(?s)"(?:[^"\\]|\\.)*"?|[{}]|[^"{}]+') AS tokens
            FROM page_texts WHERE starts_with(rest, '{')
        )
    )
),
page_blocks AS (
    SELECT page_id, sum(length(token))::INT AS block_length,
        string_agg(if(token[1] = '"', token, replace(token, 'NaN', 'null')), '' ORDER BY token_no)
            AS block,
        string_agg(if(token[1] = '"', '""', token), '' ORDER BY token_no) AS outside_strings
    FROM (
        FROM page_tokens
        QUALIFY token_no <= min(token_no) FILTER (depth = 0) OVER (PARTITION BY page_id)
    )
    GROUP BY page_id
),
judged_pages AS (
    -- DuckDB lets trailing commas and infinities pass, which JSON does not.
    SELECT *, coalesce(
        json_valid(block) AND NOT regexp_matches(outside_strings, ',\s*[\]}]|[Ii]nf|nan'), false
    ) AS is_readable
    FROM page_texts LEFT JOIN page_blocks USING (page_id)
),
readable_pages AS MATERIALIZED (
    SELECT page_id, site_id, saved_at, is_whole, block::JSON AS payload,
        payload -> '$.stage[*]' AS stage, payload -> '$.sla[*]' AS sla,
        row_number() OVER (PARTITION BY site_id ORDER BY saved_at, page_id) AS page_no
    FROM judged_pages WHERE is_readable
),
page_records AS (
    SELECT page_id, site_id, page_no, payload ->> 'generatedAt' AS generated_at,
        generate_subscripts(stage, 1)::INT AS record_no, unnest(stage) AS record
    FROM readable_pages
),
page_statuses AS (
    SELECT site_id, page_no, order_key, logger_key, max(status) AS status
    FROM (
        SELECT *, trim(record ->> 'pedido', (FROM white_space)) AS order_key,
            trim(record ->> 'logger', (FROM white_space)) AS logger_key,
            coalesce(record ->> 'status', '') AS status
        FROM page_records
    )
    WHERE order_key <> '' AND logger_key <> '' GROUP BY ALL
),

-- The short list of each site: from its newest page if that is readable, else from the stage.
current_pages AS (
    SELECT site_id, page_id FROM judged_pages
    QUALIFY is_readable
        AND row_number() OVER (PARTITION BY site_id ORDER BY saved_at DESC, page_id DESC) = 1
),
listed_records AS (
    SELECT *, list_transform(
        [record ->> 'data_coleta', record ->> 'data_entrega'],
        lambda written: coalesce(
            CASE WHEN regexp_full_match(left(written, 10), '\d{4}-\d\d?-\d\d?')
                THEN strftime(try_cast(left(written, 10) AS DATE), '%d/%m/%Y')
            END, written, ''
        )
    ) AS dates
    FROM page_records SEMI JOIN current_pages USING (page_id)
    WHERE (record ->> 'status') = 'pendente' AND (record ->> 'equipamento') = 'Sensor web'
),
listed_rows AS (
    SELECT site_id, 'html' AS source, coalesce(generated_at, '') AS generated_at,
        coalesce(record ->> 'pedido', '') AS order_code,
        coalesce(record ->> 'logger', '') AS logger,
        dates[1] AS collected_date, dates[2] AS delivered_date,
        coalesce(record ->> 'uf', '') AS state
    FROM listed_records
    UNION ALL
    SELECT site_id, 'banco', '01/07/2026 00:00 (banco)', coalesce(order_code, ''),
        coalesce(logger, ''), coalesce(strftime(collected_at, '%d/%m/%Y'), ''),
        coalesce(strftime(delivery_time, '%d/%m/%Y'), ''), coalesce(state, '')
    FROM pending ANTI JOIN current_pages USING (site_id) WHERE equipment = 'Sensor web'
),

-- Registry entries that may have been meant for a pending pair.
near_serials AS (
    SELECT DISTINCT order_key, p.logger_key AS stage_logger, r.logger_key AS registry_logger,
        levenshtein(p.bare, r.bare)::INT AS distance
    FROM (
        SELECT *, regexp_replace(upper(logger_key), '[^A-Z0-9]', '', 'g') AS bare FROM pending_pairs
    ) p JOIN (
        SELECT *, regexp_replace(upper(logger_key), '[^A-Z0-9]', '', 'g') AS bare FROM registry_only
    ) r USING (order_key)
    WHERE p.bare <> '' AND r.bare <> '' AND distance <= 1
),
misfilings AS (
    SELECT p.order_key, logger_key, item_id, r.order_key AS filed_under,
        (included_at::DATE - delivery_time::DATE)::INT AS days_apart
    FROM pending_pairs p JOIN registry_only r USING (logger_key) WHERE abs(days_apart) <= 7
),

-- The change feeds.
stage_feed AS (FROM labelled_rows WHERE change_id IS NOT NULL),
newest_stage_changes AS (
    FROM stage_feed WHERE has_pair
    QUALIFY row_number() OVER (
        PARTITION BY order_key, logger_key ORDER BY changed_at DESC, change_id DESC
    ) = 1
),
merged_items AS (
    SELECT *, NULL::BIGINT AS last_change_id
    FROM registry_items ANTI JOIN registry_changes ON id = item_id
    UNION ALL
    SELECT item_id, fk_order, fk_device, included_at, change_id FROM registry_changes
    QUALIFY NOT is_deleted
        AND row_number() OVER (PARTITION BY item_id ORDER BY changed_at DESC, change_id DESC) = 1
),
merged_registrations AS (
    SELECT DISTINCT order_key, logger_key FROM merged_items
    JOIN coded_orders o ON o.id = fk_order
    JOIN serial_devices d ON d.id = fk_device
)
