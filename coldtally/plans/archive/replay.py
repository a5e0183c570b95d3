"""Rebuild each site's dashboard panels using only its saved page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtally.functions.times import parse_leading_iso_date
from coldtally.operators.filters import load_saved_filters
from coldtally.operators.grouping import max_row_per_key
from coldtally.operators.panels import build_panel_series
from coldtally.sources.pages import PAGE_ORDER, SLA_FIELDS, STAGE_FIELDS, readable_pages
from coldtally.sources.tables import Source, Tables
from coldtally.storage.scratch import pin
from coldtally.vocabulary import ON_TIME

# Map archived record fields to the column names used by the live data.
_SHARED_FIELD_MAP = {
    "equipamento": "equipment",
    "modal": "mode_label",
    "mes_entrega": "month",
}
_STAGE_FIELD_MAP = {
    **_SHARED_FIELD_MAP,
    "pedido": "order_code",
    "uf": "state",
    "tipo_termico": "thermal_type",
}
_SLA_FIELD_MAP = {
    **_SHARED_FIELD_MAP,
    "pedido": "order_key",
    "logger": "logger_key",
    "cliente": "client",
}


def snapshot_panels(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the chart series of each site's latest readable page, for every saved filter.

    Page records are used as is. Dates that cannot be parsed as ISO dates become null.
    """
    tables = Tables.of(spark, source)
    pages = readable_pages(tables["dashboard_pages"], STAGE_FIELDS, SLA_FIELDS)
    latest_pages = pin(max_row_per_key(pages, ["site_id"], PAGE_ORDER))

    def explode_records(array_col: str, field_map: dict[str, str]) -> DataFrame:
        records = latest_pages.select(
            "site_id", F.inline(array_col)
        ).withColumnsRenamed(field_map)
        return records.withColumn(
            "delivery_time", parse_leading_iso_date("data_entrega")
        )

    shipments = explode_records("stage", _STAGE_FIELD_MAP).withColumn(
        "collected_at", parse_leading_iso_date("data_coleta")
    )
    items = explode_records("sla", _SLA_FIELD_MAP).withColumn(
        "on_time", F.col("status_sla") == ON_TIME
    )
    return build_panel_series(
        shipments, items, load_saved_filters(tables), by=["site_id"]
    )
