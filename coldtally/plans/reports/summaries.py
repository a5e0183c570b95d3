"""Report summaries as standalone queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtally import defaults
from coldtally.functions.text import or_empty
from coldtally.operators.grouping import explode_matches
from coldtally.operators.order_summary import DateOrder, summarize_orders
from coldtally.operators.reconcile import Reconciliation, reconcile
from coldtally.operators.summaries import (
    explode_scopes,
    report_dimensions,
    summarize_cutoff,
    summarize_dimensions,
)
from coldtally.plans.reports.builder import REPORT_INPUT_COLUMNS
from coldtally.plans.reports.pending import standard_report_rows
from coldtally.sources.tables import Source
from coldtally.storage.scratch import pin
from coldtally.vocabulary import OTHER_EQUIPMENT, SYOS

_REPORTED_EQUIPMENT = (SYOS, OTHER_EQUIPMENT)


def pending_by_state(
    spark: SparkSession, source: Source, *, equipment: str = SYOS
) -> DataFrame:
    """Count pending orders and loggers of one equipment type by state."""
    pending_df = reconcile(spark, source).pending_of(equipment)
    counts_df = summarize_dimensions(
        pending_df, {"state": report_dimensions()["state"]}
    )
    state_counts_df = counts_df.select(
        F.col("label").alias("state"), "orders", "loggers"
    )
    return state_counts_df.orderBy(F.desc("loggers"), "state")


def order_summary(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = defaults.CUTOFF,
    date_order: DateOrder = "calendar",
    part_length: int | None = None,
) -> DataFrame:
    """Summarize pending loggers per order, in total and on each side of the cutoff.

    ``part_length`` splits each order's lists into numbered parts of about that many characters.
    """
    pending_df = pin(
        reconcile(spark, source)
        .pending_of(*_REPORTED_EQUIPMENT)
        .select(REPORT_INPUT_COLUMNS)
    )
    options = {"date_order": date_order, "part_length": part_length}
    return summarize_orders(
        explode_scopes(pending_df, cutoff), ["equipment", "scope"], **options
    )


def order_summary_text_dates(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = defaults.CUTOFF,
    part_length: int | None = None,
) -> DataFrame:
    """Summarize orders with day-first dates compared as strings, to check against older reports."""
    return order_summary(
        spark, source, cutoff=cutoff, date_order="text", part_length=part_length
    )


def unregistered_order_summary(
    spark: SparkSession,
    source: Source,
    *,
    equipment: str = SYOS,
    part_length: int | None = None,
) -> DataFrame:
    """Summarize orders with no registrations, most recently collected first."""
    unregistered_df = pin(
        reconcile(spark, source).unregistered_of(equipment).select(REPORT_INPUT_COLUMNS)
    )
    return summarize_orders(
        unregistered_df, latest="collected", part_length=part_length
    )


def _rows_by_report(recon: Reconciliation) -> DataFrame:
    report_filters = {name: F.col(name) for name in ("syos", "outros", "unregistered")}
    return explode_matches(standard_report_rows(recon), "report", report_filters)


def report_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Count the orders and loggers in each non-empty report, without writing the reports.

    The unregistered orders report counts trimmed order codes, since they are its join key.
    """
    is_unregistered = F.col("report") == "unregistered"
    order_col = or_empty(
        F.when(is_unregistered, F.col("order_key")).otherwise(F.col("order_code"))
    )
    return (
        _rows_by_report(reconcile(spark, source))
        .groupBy("report")
        .agg(F.count_distinct(order_col).alias("orders"), F.count("*").alias("loggers"))
    )


def dimension_summaries(spark: SparkSession, source: Source) -> DataFrame:
    """Count each report's orders and loggers by state, mode, month, thermal type and prefix."""
    reports_df = _rows_by_report(reconcile(spark, source))
    dimensions = report_dimensions()
    dimensions["prefix"] = F.when(F.col("outros"), dimensions["prefix"])
    return summarize_dimensions(reports_df, dimensions, ["report"])


def cutoff_summary(
    spark: SparkSession, source: Source, *, cutoff: date = defaults.CUTOFF
) -> DataFrame:
    """Count pending orders and loggers before the cutoff, on or after it, undated and in total."""
    return summarize_cutoff(
        reconcile(spark, source).pending_of(*_REPORTED_EQUIPMENT),
        cutoff,
        _REPORTED_EQUIPMENT,
    )
