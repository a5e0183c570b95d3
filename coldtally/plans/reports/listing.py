"""Per-site pending logger listings from saved dashboard pages, falling back to the live tables."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtally import defaults
from coldtally.functions.text import or_empty, site_file_stem
from coldtally.functions.times import (
    day_first_date,
    format_run_time,
    parse_time,
    reformat_iso_date,
)
from coldtally.operators.joins import lookup_join
from coldtally.operators.order_summary import DateOrder
from coldtally.operators.reconcile import Reconciliation, reconcile
from coldtally.operators.tasks import run_concurrently
from coldtally.operators.windows import SplitWindow
from coldtally.plans.reports.titles import LISTING_HEADERS
from coldtally.sinks.csv import write_csv
from coldtally.sinks.workbook import NamedTable, write_workbooks
from coldtally.sources.pages import newest_pages, with_payload
from coldtally.sources.tables import Source, Tables
from coldtally.storage.paths import replacing
from coldtally.storage.scratch import output_folder, pin
from coldtally.vocabulary import PENDING, SENSOR_WEB

# Values of the `source` column, which records where a site's rows came from.
FROM_PAGE, FROM_TABLES = "html", "banco"

_RECORD_FIELDS = (
    "pedido",
    "logger",
    "uf",
    "data_coleta",
    "data_entrega",
    "status",
    "equipamento",
)
_SOURCE_COLUMNS = ["site_id", "source", "generated_at"]


def pending_listing(
    spark: SparkSession,
    source: Source,
    *,
    equipment: str = SENSOR_WEB,
    run_time: datetime = defaults.RUN_TIME,
    date_order: DateOrder = "text",
    output: str | None = None,
) -> DataFrame:
    """List each site's pending loggers of one equipment type, as shown on its dashboard.

    Sites whose latest page is missing or unreadable fall back to the live tables. Page dates may be
    arbitrary strings, so they are sorted lexicographically unless ``date_order`` is ``calendar``.
    Writes to ``<output>/listing`` a workbook per site (even if empty), the CSV files, and a
    ``sites`` table with each site's source, generation timestamp and row count.
    """
    recon = reconcile(spark, source)
    sites_df = pin(_site_sources(recon.tables, equipment, run_time))
    display_date = F.col("collected_date")
    sort_date = (
        display_date if date_order == "text" else F.to_date(parse_time(display_date))
    )
    pending_df = _rows(recon, sites_df, equipment).withColumn("collected", sort_date)
    sort_keys = ["collected", "order_code", "logger"]
    window = SplitWindow(
        pending_df, ["site_id"], [F.desc(sort_keys[0]), *sort_keys[1:]]
    )
    listing_df = pin(window.rank("position", sort_keys, "line").drop("collected"))

    sheet = NamedTable(f"{equipment} pendentes", listing_df, LISTING_HEADERS)
    csv_table = replace(sheet, headers={"site_id": "Unidade", **LISTING_HEADERS})
    with replacing(output_folder(spark, output) / "listing") as staging_dir:
        write_tasks = [
            lambda: write_workbooks(
                [sheet], staging_dir / "workbooks", site_file_stem(), always=sites_df
            ),
            lambda: write_csv(
                csv_table.titled(listing_df.orderBy("site_id", "line")),
                staging_dir / "csv",
            ),
            lambda: (staging_dir / "sites").store(
                _build_overview(sites_df, listing_df)
            ),
        ]
        run_concurrently(spark, write_tasks)
    return listing_df.drop("line")


def source_fallback(
    spark: SparkSession,
    source: Source,
    *,
    equipment: str = SENSOR_WEB,
    run_time: datetime = defaults.RUN_TIME,
) -> DataFrame:
    """Show which sites are listed from their page and which fall back to the live tables.

    Returns each site's source, generation timestamp and row count, even if its listing is empty.
    """
    recon = reconcile(spark, source)
    sites_df = pin(_site_sources(recon.tables, equipment, run_time))
    return _build_overview(sites_df, _rows(recon, sites_df, equipment))


def _site_sources(tables: Tables, equipment: str, run_time: datetime) -> DataFrame:
    """Return each site's source, timestamp and matching ``records`` from its latest page."""
    latest_pages_df = newest_pages(tables["dashboard_pages"])
    shipment_sites_df = tables["shipment_stage"].select("site_id").distinct()
    is_readable = F.col("is_readable")
    pending_records = F.filter(
        "stage", lambda r: (r.status == PENDING) & (r.equipamento == equipment)
    )
    fallback_timestamp = f"{format_run_time(run_time)} ({FROM_TABLES})"
    return (
        with_payload(latest_pages_df, stage=_RECORD_FIELDS)
        .join(shipment_sites_df, "site_id", "full")
        .select(
            "site_id",
            F.when(is_readable, FROM_PAGE).otherwise(FROM_TABLES).alias("source"),
            F.when(is_readable, or_empty("generatedAt"))
            .otherwise(fallback_timestamp)
            .alias("generated_at"),
            F.when(is_readable, pending_records).alias("records"),
        )
    )


def _rows(recon: Reconciliation, sites_df: DataFrame, equipment: str) -> DataFrame:
    def to_listing_schema(
        df: DataFrame, order_col: str, date_cols: list[Column], state_col: str
    ) -> DataFrame:
        listing_cols = [
            or_empty(order_col),
            or_empty("logger"),
            *date_cols,
            or_empty(state_col),
        ]
        return df.select(*_SOURCE_COLUMNS, *listing_cols).toDF(
            *_SOURCE_COLUMNS, *LISTING_HEADERS
        )

    records_df = sites_df.select(*_SOURCE_COLUMNS, F.inline("records"))
    page_date_cols = [
        reformat_iso_date("data_coleta"),
        reformat_iso_date("data_entrega"),
    ]
    fallback_sites_df = sites_df.filter(F.col("source") == FROM_TABLES).select(
        _SOURCE_COLUMNS
    )
    live_df = lookup_join(
        recon.pending_of(equipment),
        fallback_sites_df,
        ["site_id"],
        "inner",
        recon.hot_keys,
    )
    live_date_cols = [day_first_date("collected_at"), day_first_date("delivery_time")]
    page_listing_df = to_listing_schema(records_df, "pedido", page_date_cols, "uf")
    return page_listing_df.union(
        to_listing_schema(live_df, "order_code", live_date_cols, "state")
    )


def _build_overview(sites_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    counts_df = listing_df.groupBy("site_id").agg(F.count("*").alias("row_count"))
    return sites_df.select(_SOURCE_COLUMNS).join(counts_df, "site_id", "left").fillna(0)
