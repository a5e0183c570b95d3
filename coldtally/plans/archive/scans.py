"""Record extraction and integrity checks for archived pages. These jobs require no shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtally.sources.pages import (
    SLA_FIELDS,
    STAGE_FIELDS,
    is_whole,
    with_data_block,
    with_payload,
)
from coldtally.sources.tables import Source, Tables
from coldtally.storage.paths import Location, publish
from coldtally.storage.scratch import output_folder, pin


def snapshot_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each page is complete, any payload error, and whether the payload parses."""
    pages = with_payload(with_data_block(Tables.of(spark, source)["dashboard_pages"]))
    is_complete = is_whole("html").alias("is_whole")
    return pages.select("page_id", is_complete, "payload_fault", "is_readable")


def snapshot_scan_stage(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Extract all stage records, quarantining unreadable pages in ``<output>/unreadable_pages``."""
    pages = Tables.of(spark, source)["dashboard_pages"]
    generated_at = F.col("generatedAt").alias("generated_at")
    return _scan_records(
        pages, "stage", STAGE_FIELDS, generated_at, output_folder(spark, output)
    )


def snapshot_scan_sla(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Extract all SLA records with their page's deadline, quarantining unreadable pages."""
    pages = Tables.of(spark, source)["dashboard_pages"]
    deadline = F.col("params.slaPrazoDias").alias("deadline_days")
    return _scan_records(
        pages, "sla", SLA_FIELDS, deadline, output_folder(spark, output)
    )


def _scan_records(
    pages: DataFrame,
    array_col: str,
    fields: Sequence[str],
    metadata_col: Column,
    output_dir: Location,
) -> DataFrame:
    # Parsing is expensive, so do it once for both the records and the quarantined pages.
    parsed = with_payload(pages, **{array_col: fields})
    parsed = pin(
        parsed.withColumn("html", F.when(~F.col("is_readable"), F.col("html")))
    )
    publish(
        parsed.filter("NOT is_readable").select(pages.columns),
        output_dir / "unreadable_pages",
    )
    return (
        parsed.filter("is_readable")
        .select("*", F.posexplode(array_col).alias("index", "record"))
        .select(
            "page_id",
            (F.col("index") + 1).alias("record_no"),
            "site_id",
            metadata_col,
            "record.*",
        )
    )
