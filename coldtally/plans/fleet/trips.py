"""Trip analysis. A trip is one logger on one order, taken from the pair's main row.

The data can be heavily skewed: a placeholder serial can account for a large share of all trips,
and most trips can share one lane (state and mode). No job here processes all rows of a logger or
lane in a single task.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtally import defaults
from coldtally.functions.text import or_empty
from coldtally.functions.times import hours_between, timestamp_ntz_literal
from coldtally.operators.grouping import unpivot_values
from coldtally.operators.joins import lookup_join
from coldtally.operators.reconcile import Reconciliation, reconcile
from coldtally.operators.windows import SplitWindow
from coldtally.sources.tables import Source
from coldtally.storage.scratch import pin
from coldtally.vocabulary import PAIR_KEYS

_LANE_KEYS = ["state", "mode_label"]


def _select_trips(recon: Reconciliation) -> DataFrame:
    rows = recon.main_rows("collected_at").filter(F.isnotnull("collected_at"))
    return rows.select(
        *PAIR_KEYS, "collected_at", F.col("delivery_time").alias("delivered_at")
    )


def logger_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Number each logger's trips chronologically and compute the idle hours between them."""
    trips = _select_trips(reconcile(spark, source))
    window = SplitWindow(trips, ["logger_key"], ["collected_at", "order_key"])
    return window.with_neighbours("trip_no", "delivered_at").select(
        "logger_key",
        "trip_no",
        "order_key",
        "collected_at",
        "delivered_at",
        F.col("previous.order_key").alias("previous_order"),
        hours_between("previous.delivered_at", "collected_at").alias("idle_hours"),
        F.isnull("next").alias("is_last"),
    )


def logger_double_booking(spark: SparkSession, source: Source) -> DataFrame:
    """Find trips that overlap other trips of the same logger, and count the overlaps.

    Uses a sweep line to avoid pairwise comparisons. A trip overlaps all trips that start before it
    ends, minus those that have ended by the time it starts; both are running counts per logger.
    """
    trips = _select_trips(reconcile(spark, source)).filter(
        "delivered_at > collected_at"
    )
    endpoints = unpivot_values({1: "collected_at", 0: "delivered_at"}, "starts", "time")
    events = trips.select("*", endpoints)
    # On equal timestamps, ends sort before starts so that back-to-back trips do not overlap.
    timeline = SplitWindow(
        events.withColumn("ends", 1 - F.col("starts")),
        ["logger_key"],
        ["time", "starts"],
    ).running_sums(started="starts", ended="ends")
    overlap_count = (
        F.sum(F.col("ends") * F.col("started") - F.col("starts") * F.col("ended")) - 1
    )
    return (
        timeline.groupBy("logger_key", "order_key", "collected_at", "delivered_at")
        .agg(overlap_count.alias("overlap_count"))
        .filter(F.col("overlap_count") > 0)
    )


def overdue_in_transit(
    spark: SparkSession,
    source: Source,
    *,
    percentile: int = 95,
    min_trips: int = 20,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Flag loggers in transit for longer than the given percentile of their lane's completed trips.

    Lanes with fewer than ``min_trips`` completed trips fall back to the percentile over all lanes.
    """
    end_time = F.when(F.col("is_delivered"), F.col("delivery_time")).otherwise(
        timestamp_ntz_literal(as_of)
    )
    trips = pin(
        reconcile(spark, source)
        .main_rows("collected_at", *_LANE_KEYS)
        .withColumns(
            {
                "state": or_empty("state"),
                "hours": hours_between("collected_at", end_time),
            }
        )
        .filter(F.col("hours") > 0)
        .select(*PAIR_KEYS, *_LANE_KEYS, "is_delivered", "hours")
    )
    limits = pin(_compute_lane_percentiles(trips.filter("is_delivered"), percentile))
    global_limit = limits.filter(F.isnull("state")).first()
    lane_limits = limits.filter(F.col("trips") >= min_trips)
    limit = F.coalesce("limit_hours", F.lit(global_limit and global_limit.limit_hours))
    return (
        lookup_join(trips.filter("NOT is_delivered"), lane_limits, _LANE_KEYS)
        .filter(F.col("hours") > limit)
        .select(
            *PAIR_KEYS,
            *_LANE_KEYS,
            F.col("hours").alias("elapsed_hours"),
            limit.alias("limit_hours"),
        )
    )


def _compute_lane_percentiles(completed_trips: DataFrame, percentile: int) -> DataFrame:
    """Compute the exact percentile of trip hours per lane, plus a global row with null lane keys."""
    duration_counts = completed_trips.groupingSets(
        [[*_LANE_KEYS, "hours"], ["hours"]], *_LANE_KEYS, "hours"
    ).count()
    window = SplitWindow(duration_counts, _LANE_KEYS, ["hours"])
    lane_totals = window.rows.groupBy(*_LANE_KEYS).agg(F.sum("count").alias("trips"))
    return (
        lookup_join(window.running_sums(so_far="count"), lane_totals, _LANE_KEYS)
        .filter(100 * F.col("so_far") >= percentile * F.col("trips"))
        .groupBy(*_LANE_KEYS, "trips")
        .agg(F.min("hours").alias("limit_hours"))
    )
