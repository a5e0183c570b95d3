SELECT page_id, record_no, site_id, deadline_days, record ->> 'order_item_id' AS order_item_id,
    record ->> 'pedido' AS pedido, record ->> 'logger' AS logger, record ->> 'cliente' AS cliente,
    record ->> 'equipamento' AS equipamento, record ->> 'modal' AS modal,
    record ->> 'data_entrega' AS data_entrega, record ->> 'mes_entrega' AS mes_entrega,
    record ->> 'data_inclusao' AS data_inclusao, try_cast(record ->> 'dias' AS INT) AS dias,
    record ->> 'status_sla' AS status_sla
FROM (
    SELECT page_id, site_id, try_cast(payload ->> '$.params.slaPrazoDias' AS INT) AS deadline_days,
        generate_subscripts(sla, 1)::INT AS record_no, unnest(sla) AS record
    FROM readable_pages
)
