"""Change history of each site's readable pages.

Only page ids and counts are sorted. The records, which make up most of the data, are matched to
those of the adjacent page by key, so a site with a large archive does not cause skew.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldtally.functions.text import normalize_key, or_empty
from coldtally.operators.joins import lookup_join
from coldtally.operators.windows import SplitWindow
from coldtally.sources.pages import (
    PAGE_ORDER,
    SLA_FIELDS,
    STAGE_FIELDS,
    count_records,
    readable_pages,
)
from coldtally.sources.tables import Source, Tables
from coldtally.storage.paths import publish
from coldtally.storage.scratch import output_folder, pin
from coldtally.vocabulary import ON_TIME, PAIR_KEYS, PENDING


def snapshot_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Track each site's record counts across pages and flag refreshes that changed no records."""
    pages = readable_pages(
        Tables.of(spark, source)["dashboard_pages"], STAGE_FIELDS, SLA_FIELDS
    )
    counts = pages.select(
        "page_id",
        "site_id",
        F.col("generatedAt").alias("generated_at"),
        F.col("params.slaPrazoDias").alias("deadline_days"),
        F.col("onlyOrder").alias("registry_only"),
        F.size("stage").cast("bigint").alias("stage_records"),
        F.size("sla").cast("bigint").alias("sla_records"),
        count_records("stage", "status", PENDING).alias("pending"),
        count_records("sla", "status_sla", ON_TIME).alias("on_time"),
        "saved_at",
        # Compare a hash of the record arrays, which would be too expensive to shuffle.
        F.sha2(F.to_json(F.struct("stage", "sla")), 256).alias("digest"),
    )
    window = SplitWindow(pin(counts), ["site_id"], PAGE_ORDER)
    return window.with_neighbours("page_no", "pending", "digest").select(
        *counts.drop("saved_at", "digest").columns,
        (F.col("pending") - F.col("previous.pending")).alias("pending_change"),
        (F.col("digest") == F.col("previous.digest")).alias("unchanged"),
    )


def snapshot_diff(spark: SparkSession, source: Source) -> DataFrame:
    """List the pairs that were added, removed or changed status between consecutive pages."""
    kind = F.when(F.isnull("old_status"), "added").when(
        F.isnull("new_status"), "removed"
    )
    return (
        detect_status_changes(Tables.of(spark, source)["dashboard_pages"])
        .filter(F.isnotnull("previous_page_id"))
        .select(
            "page_id",
            *PAIR_KEYS,
            "site_id",
            "previous_page_id",
            kind.otherwise("status_changed").alias("change_kind"),
            "old_status",
            "new_status",
        )
    )


def snapshot_status_history(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write each pair's status history (SCD Type 2) to ``<output>/status_history``.

    A validity period runs from one status change to the pair's next, so the window only processes
    pages on which the pair changed.
    """
    changes = detect_status_changes(Tables.of(spark, source)["dashboard_pages"])
    pair_window = Window.partitionBy("site_id", *PAIR_KEYS).orderBy("page_no")
    end_page_no = F.coalesce(
        F.lead("page_no").over(pair_window), F.col("site_pages") + 1
    )
    periods = changes.select(
        F.col("page_id").alias("first_page_id"),
        *PAIR_KEYS,
        "site_id",
        F.col("new_status").alias("status"),
        F.col("saved_at").alias("valid_from"),
        F.lead("saved_at").over(pair_window).alias("valid_to"),
        (end_page_no - F.col("page_no")).alias("pages"),
    )
    target = output_folder(spark, output) / "status_history"
    return publish(periods.filter(F.isnotnull("status")), target)


def detect_status_changes(pages: DataFrame) -> DataFrame:
    """Return one row per readable page and pair whose status differs from the previous page.

    ``old_status`` or ``new_status`` is null where the pair is absent. Every pair on a site's first
    page counts as new. ``page_no`` is the page's position in its site, from 1 to ``site_pages``.
    """
    parsed = pin(readable_pages(pages, stage=("pedido", "logger", "status")))
    window = SplitWindow(parsed.select("site_id", *PAGE_ORDER), ["site_id"], PAGE_ORDER)
    page_counts = window.rows.groupBy("site_id").agg(F.count("*").alias("site_pages"))
    page_sequence = lookup_join(
        window.with_neighbours("page_no"), page_counts, ["site_id"]
    )

    # Emit each record twice: as the new status on its own page and the old status on the next.
    status = or_empty("status")
    null_status = F.lit(None).cast("string")
    fields = [
        "page_id",
        "saved_at",
        "page_no",
        "previous_page_id",
        "old_status",
        "new_status",
    ]
    current_row = [
        *map(F.col, fields[:3]),
        F.col("previous.page_id"),
        null_status,
        status,
    ]
    next_page_cols = [
        F.col("next.page_id"),
        F.col("next.saved_at"),
        F.col("page_no") + 1,
    ]
    next_row = [*next_page_cols, F.col("page_id"), status, null_status]
    row_structs = (
        F.struct(*(v.alias(n) for n, v in zip(fields, row)))
        for row in (current_row, next_row)
    )
    return (
        parsed.select("page_id", "stage")
        .join(page_sequence, "page_id")
        .select(*page_sequence.columns, F.inline("stage"))
        .withColumns(
            {
                "order_key": normalize_key("pedido"),
                "logger_key": normalize_key("logger"),
            }
        )
        .select("site_id", "site_pages", *PAIR_KEYS, F.inline(F.array(*row_structs)))
        .dropna(subset=["page_id", *PAIR_KEYS])
        .groupBy("site_id", "site_pages", *PAIR_KEYS, *fields[:4])
        .agg(
            F.max("old_status").alias("old_status"),
            F.max("new_status").alias("new_status"),
        )
        .filter(~F.equal_null("old_status", "new_status"))
    )
