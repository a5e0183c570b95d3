"""Semicolon-delimited files: site upload ingestion and shipment stage export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtally.functions.times import day_first_time
from coldtally.operators.joins import lookup_join
from coldtally.operators.tasks import run_concurrently
from coldtally.sinks.csv import read_csv, write_csv
from coldtally.sources.tables import Source, Tables
from coldtally.sources.uploads import FIELDS, parse_lines
from coldtally.storage.appended import AppendOnlyTable
from coldtally.storage.paths import Location, replacing
from coldtally.storage.scratch import output_folder, pin

#: Deduplication key across runs. Includes the hash, as a site may reuse a file name for new lines.
LINE_KEY_COLUMNS = ["site_id", "file_name", "line_no", "line_hash"]


def stage_upload_ingest(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Load uploads as typed rows into ``<output>/accepted``, with rejects in ``<output>/quarantine``.

    A line is skipped if an earlier run loaded the same site, file name, line number and content.
    Returns all stored lines with their validation result in ``verdict``.
    """
    output_dir = output_folder(spark, output)
    uploads_df = Tables.of(spark, source)["stage_uploads"]
    parsed_df = pin(
        parse_lines(uploads_df.withColumn("line_hash", F.xxhash64("line_text")))
    )
    is_accepted = F.col("verdict") == "accepted"
    accepted_df, quarantined_df = run_concurrently(
        spark,
        [
            lambda: _append_new_lines(
                parsed_df.filter(is_accepted).drop("line_text"), output_dir / "accepted"
            ),
            lambda: _append_new_lines(
                parsed_df.filter(~is_accepted), output_dir / "quarantine"
            ),
        ],
    )
    output_cols = ["line_id", "verdict", *FIELDS, "bad_times"]
    return accepted_df.select(output_cols).union(quarantined_df.select(output_cols))


def _append_new_lines(lines_df: DataFrame, table_dir: Location) -> DataFrame:
    table = AppendOnlyTable(table_dir)
    if table.exists:
        existing_keys_df = table.read().select(LINE_KEY_COLUMNS).distinct()
        lines_df = lookup_join(
            lines_df, existing_keys_df, LINE_KEY_COLUMNS, "left_anti"
        )
    table.append(lines_df)
    return table.read()


def stage_csv_export(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Export the shipment stage to ``<output>/stage_csv`` for spreadsheets, then read it back."""
    export_df = Tables.of(spark, source)["shipment_stage"].select(
        "order_code",
        "logger",
        "state",
        "packaging",
        "thermal_range",
        "transport_mode",
        day_first_time("collected_at").alias("collected_time"),
        day_first_time("delivered_at").alias("delivered_time"),
    )
    target = output_folder(spark, output) / "stage_csv"
    with replacing(target) as staging_dir:
        write_csv(export_df, staging_dir)
    return read_csv(target, export_df.columns)
