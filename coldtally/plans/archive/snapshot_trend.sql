WITH counts AS (
    SELECT *,
        len(list_filter(stage, lambda r: (r ->> 'status') = 'pendente')) AS pending,
        len(list_filter(sla, lambda r: (r ->> 'status_sla') = 'dentro')) AS on_time,
        to_json([
            list_transform(stage, lambda r: json_extract_string(r, [
                'pedido', 'logger', 'uf', 'embalagem', 'faixa', 'equipamento', 'modal',
                'tipo_termico', 'status', 'data_coleta', 'data_entrega', 'mes_entrega'
            ])),
            list_transform(sla, lambda r: json_extract_string(r, [
                'order_item_id', 'pedido', 'logger', 'cliente', 'equipamento', 'modal',
                'data_entrega', 'mes_entrega', 'data_inclusao', 'dias', 'status_sla'
            ]))
        ])::TEXT AS records
    FROM readable_pages
)
SELECT page_id, site_id, payload ->> 'generatedAt' AS generated_at,
    try_cast(payload ->> '$.params.slaPrazoDias' AS INT) AS deadline_days,
    try_cast(payload ->> 'onlyOrder' AS BIGINT) AS registry_only,
    len(stage) AS stage_records, len(sla) AS sla_records, pending, on_time,
    pending - lag(pending) OVER site AS pending_change,
    records = lag(records) OVER site AS unchanged
FROM counts WINDOW site AS (PARTITION BY site_id ORDER BY page_no)
