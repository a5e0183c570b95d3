"""User-facing table names and column headers for the reports."""

DETAIL = "Analitico completo"
UNDATED = "Sem data entrega"
BY_ORDER = "Resumo por pedido"
BY_CUTOFF = "Resumo corte entrega"

# Maps each side of the cutoff to the label used in its table and file names.
CUTOFF_SIDE_LABELS = {"before": "antes", "after": "apos"}

# Maps each dimension to its summary table name and label column header.
DIMENSIONS = {
    "prefix": ("Resumo por prefixo", "Prefixo logger"),
    "state": ("Resumo por UF", "UF"),
    "mode": ("Resumo por modal", "Modal"),
    "month": ("Resumo por mes entrega", "Mes entrega"),
    "thermal": ("Resumo tipo termico", "Tipo termico"),
}

DETAIL_HEADERS = {
    "order_code": "Pedido",
    "logger": "Logger",
    "logger_prefix": "Prefixo logger",
    "state": "UF",
    "mode_label": "Modal",
    "packaging": "Embalagem",
    "thermal_range": "Faixa termica",
    "thermal_type": "Tipo termico",
    "equipment": "Equipamento",
    "status": "Status stage",
    "collected_time": "Data coleta",
    "delivered_time": "Data entrega",
    "collected_date": "Data coleta (so data)",
    "delivered_date": "Data entrega (so data)",
    "collected_month": "Mes coleta",
    "delivered_month": "Mes entrega",
    "pair_key": "Chave pedido+logger",
    "order_unregistered": "Pedido zerado na orders",
}

ORDER_HEADERS = {
    "order_code": "Pedido",
    "row_count": "Qtd_loggers",
    "state": "UF",
    "modes": "Modal",
    "packagings": "Embalagens",
    "thermal_types": "Tipos_termicos",
    "collected_min": "Data_coleta_min",
    "collected_max": "Data_coleta_max",
    "delivered_min": "Data_entrega_min",
    "delivered_max": "Data_entrega_max",
    "loggers": "Loggers",
}

COUNT_HEADERS = {"orders": "Pedidos", "loggers": "Loggers"}
CUTOFF_HEADERS = {"label": "Corte entrega", **COUNT_HEADERS}

LISTING_HEADERS = {
    "order_code": "Pedido",
    "logger": "Logger",
    "collected_date": "Data coleta",
    "delivered_date": "Data entrega",
    "state": "UF",
}
