"""Streaming ingestion of saved dashboard pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtally.operators.tasks import run_concurrently
from coldtally.sources.pages import (
    PAGE_ORDER,
    STAGE_FIELDS,
    count_records,
    is_whole,
    with_payload,
)
from coldtally.sources.tables import Source, Tables
from coldtally.storage.appended import AppendOnlyTable
from coldtally.storage.keyed import BATCH_ORDER, KeyedTable, as_changes
from coldtally.storage.scratch import output_folder, pin
from coldtally.streaming.runner import BATCHES, for_each_batch, read_stream
from coldtally.vocabulary import PENDING


def stream_page_ingest(
    spark: SparkSession,
    source: Source,
    *,
    batches: int = BATCHES,
    output: str | None = None
) -> DataFrame:
    """Maintain each site's page counts and latest complete, parseable snapshot.

    ``<output>/sites`` holds the counts and, in ``current.stage``, that snapshot's stage records.
    Invalid pages are appended to ``<output>/quarantine`` with a rejection ``reason``.
    """
    folder = output_folder(spark, output)
    pages = _validate_pages(
        read_stream(Tables.of(spark, source), "dashboard_pages", folder, batches)
    )
    quarantine = AppendOnlyTable(folder / "quarantine")
    sites = KeyedTable(folder / "sites", ["site_id"], BATCH_ORDER)
    sites.create(as_changes(_aggregate_by_site(_to_page_counts(pages)), 0))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = pin(batch_df)
        rejected = batch_df.filter(F.isnotnull("reason")).drop("current")
        existing = sites.read(only=batch_df.select("site_id").distinct())
        totals = as_changes(
            _aggregate_by_site(_to_page_counts(batch_df).union(existing)), batch_id
        )
        writes = [
            lambda: quarantine.append(rejected, batch_id),
            lambda: sites.merge(totals, batch_id),
        ]
        run_concurrently(spark, writes)

    for_each_batch(pages, folder, process_batch)
    return sites.read().select(
        "site_id",
        "pages",
        "rejected",
        "current.page_id",
        "current.saved_at",
        F.array_size("current.stage").cast("bigint").alias("stage_records"),
        count_records("current.stage", "status", PENDING).alias("pending"),
    )


def _validate_pages(pages: DataFrame) -> DataFrame:
    """Parse valid pages into ``current``; keep the raw HTML and a ``reason`` for invalid ones."""
    reason = F.when(~is_whole("html"), "not_whole").when(
        ~F.col("is_readable"), "not_readable"
    )
    is_valid = F.isnull("reason")
    return (
        with_payload(pages, STAGE_FIELDS)
        .withColumn("reason", reason)
        .select(
            "site_id",
            *PAGE_ORDER,
            "reason",
            F.when(~is_valid, F.col("html")).alias("html"),
            F.when(is_valid, F.struct(*PAGE_ORDER, "stage")).alias("current"),
        )
    )


def _to_page_counts(validated_pages: DataFrame) -> DataFrame:
    count_exprs = "1L AS pages", "bigint(reason IS NOT NULL) AS rejected"
    return validated_pages.selectExpr("site_id", *count_exprs, "current")


def _aggregate_by_site(page_counts: DataFrame) -> DataFrame:
    return page_counts.groupBy("site_id").agg(
        F.sum("pages").alias("pages"),
        F.sum("rejected").alias("rejected"),
        F.max("current").alias("current"),
    )
