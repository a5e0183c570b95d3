SELECT page_id, record_no, site_id, generated_at, record ->> 'pedido' AS pedido,
    record ->> 'logger' AS logger, record ->> 'uf' AS uf, record ->> 'embalagem' AS embalagem,
    record ->> 'faixa' AS faixa, record ->> 'equipamento' AS equipamento,
    record ->> 'modal' AS modal, record ->> 'tipo_termico' AS tipo_termico,
    record ->> 'status' AS status, record ->> 'data_coleta' AS data_coleta,
    record ->> 'data_entrega' AS data_entrega, record ->> 'mes_entrega' AS mes_entrega
FROM page_records
