"""Per-site workbooks of pending loggers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtally.functions.text import or_empty, site_file_stem, extract_site_from_path
from coldtally.operators.grouping import explode_matches, unpivot_values
from coldtally.operators.reconcile import reconcile
from coldtally.operators.tasks import run_concurrently
from coldtally.operators.windows import SplitWindow
from coldtally.plans.reports import titles
from coldtally.sinks.spreadsheet_xml import SHEET_ROWS
from coldtally.sinks.workbook import NamedTable, measure_sheets, write_workbooks
from coldtally.sources.tables import Source
from coldtally.storage.paths import replacing
from coldtally.storage.scratch import output_folder, pin

_BY_STATE = titles.DIMENSIONS["state"][0]
_DETAIL_HEADERS = {
    "order_code": "Pedido",
    "logger": "Logger",
    "state": "UF",
    "collected_at": "Data coleta",
    "delivered_at": "Data entrega",
}
_SUMMARY_HEADERS = {
    titles.BY_ORDER: {"label": "Pedido", "loggers": "Loggers"},
    _BY_STATE: {"label": "UF", "loggers": "Loggers"},
}
_SHEETS = [titles.DETAIL, *_SUMMARY_HEADERS, titles.UNDATED]
_SHEET_KEYS = ["site_id", "sheet"]


def site_workbooks(
    spark: SparkSession,
    source: Source,
    *,
    sheet_rows: int = SHEET_ROWS,
    output: str | None = None
) -> DataFrame:
    """Write ``<output>/workbooks/site_<id>.xlsx`` for each site that has pending loggers.

    Returns what each sheet holds as read back from the files. Continuation sheets count with the
    sheet that they continue.
    """
    pending_df = reconcile(spark, source).pending.select("site_id", *_DETAIL_HEADERS)
    target = output_folder(spark, output) / "workbooks"
    with replacing(target) as staging_dir:
        tables = _tables(pending_df)
        stem = site_file_stem()
        sheets_df = write_workbooks(
            tables, staging_dir, stem, in_volumes=False, sheet_rows=sheet_rows
        )

    is_summary = F.col("sheet_no").isin(
        [_SHEETS.index(name) + 1 for name in _SUMMARY_HEADERS]
    )
    logger_count = F.when(is_summary, F.col("total")).otherwise(F.col("row_count"))
    site_id = extract_site_from_path("file_name").alias("site_id")
    return (
        measure_sheets(sheets_df, target)
        .groupBy("file_name", "sheet_no")
        .agg(
            F.min_by("sheet_name", "part").alias("sheet_name"),
            F.sum("row_count").alias("row_count"),
            F.sum(logger_count).alias("loggers"),
        )
        .select(site_id, "sheet_no", "sheet_name", "row_count", "loggers", "file_name")
    )


def _tables(pending_df: DataFrame) -> list[NamedTable]:
    sheet_filters = {
        titles.DETAIL: F.lit(True),
        titles.UNDATED: F.isnull("delivered_at"),
    }
    detail_order = [F.desc_nulls_last("collected_at"), "order_code", "logger"]
    detail_window = SplitWindow(
        explode_matches(pending_df, "sheet", sheet_filters), _SHEET_KEYS, detail_order
    )

    group_cols = {titles.BY_ORDER: or_empty("order_code"), _BY_STATE: or_empty("state")}
    counts_df = (
        detail_window.rows.filter(F.col("sheet") == titles.DETAIL)
        .select("site_id", unpivot_values(group_cols, "sheet"))
        .groupBy(*_SHEET_KEYS, "label")
        .agg(F.count("*").alias("loggers"))
    )
    summary_order = [F.desc("loggers"), "label"]
    detail_df, summary_df = run_concurrently(
        pending_df.sparkSession,
        [
            lambda: pin(detail_window.row_number("line")),
            lambda: pin(
                SplitWindow(counts_df, _SHEET_KEYS, summary_order).row_number("line")
            ),
        ],
    )

    def build_table(name: str) -> NamedTable:
        sheet_df = (summary_df if name in _SUMMARY_HEADERS else detail_df).filter(
            F.col("sheet") == name
        )
        headers = _SUMMARY_HEADERS.get(name, _DETAIL_HEADERS)
        return NamedTable(name, sheet_df, headers, optional=name == titles.UNDATED)

    return [build_table(name) for name in _SHEETS]
