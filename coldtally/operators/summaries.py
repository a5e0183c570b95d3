"""Aggregations for pending reports. Each takes labelled pending stage rows.

``by`` lists the grouping columns that identify a report, so several can be computed in one pass.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldtally.functions.text import logger_prefix, or_empty
from coldtally.functions.times import month_label, timestamp_ntz_literal
from coldtally.operators.grouping import (
    create_literal_df,
    explode_matches,
    unpivot_values,
)
from coldtally.operators.joins import lookup_join
from coldtally.operators.skew import find_hot_values


def cutoff_bucket(cutoff: date) -> Column:
    """Bucket deliveries as ``before`` the cutoff, ``after`` (from 00:00 on), or ``undated``."""
    delivery_time = F.col("delivery_time")
    cutoff_time = timestamp_ntz_literal(cutoff)
    bucket = F.when(delivery_time < cutoff_time, "before").when(
        delivery_time >= cutoff_time, "after"
    )
    return bucket.otherwise("undated")


def explode_scopes(df: DataFrame, cutoff: date) -> DataFrame:
    """Emit each row with ``scope`` ``all``, and again with ``before`` or ``after`` if dated."""
    conditions = {
        bucket: cutoff_bucket(cutoff) == bucket for bucket in ("before", "after")
    }
    return explode_matches(df, "scope", {"all": F.lit(True), **conditions})


def with_order_pending(df: DataFrame, pending_df: DataFrame) -> DataFrame:
    """Add ``order_pending``: the logger count in ``pending_df`` for the row's raw order code.

    Aggregating and joining back avoids a window, which would send a very large order to one task.
    """
    keys = ["order_code"]
    counts_df = (
        pending_df.dropna(subset=keys)
        .groupBy(keys)
        .agg(F.count("logger").alias("order_pending"))
    )
    return lookup_join(
        df, counts_df, keys, hot=find_hot_values(pending_df, keys, row_tag="line")
    )


def _order_and_logger_counts() -> list[Column]:
    return [
        F.count_distinct(or_empty("order_code")).alias("orders"),
        F.count("*").alias("loggers"),
    ]


def report_dimensions() -> dict[str, Column]:
    """Return the dimensions that reports group by. Missing values get the label ''."""
    return {
        "prefix": logger_prefix("logger"),
        "state": or_empty("state"),
        "mode": F.col("mode_label"),
        "month": month_label("delivery_time"),
        "thermal": F.col("thermal_type"),
    }


def summarize_dimensions(
    df: DataFrame, dimensions: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Count ``loggers`` and distinct ``orders`` per ``dimension`` and ``label`` in one pass.

    ``position`` ranks labels by descending logger count, except months, which are newest first.
    Rows are left out of any dimension for which they are null.
    """
    counts_df = (
        df.select(*by, "order_code", unpivot_values(dimensions, "dimension"))
        .filter(F.isnotnull("label"))
        .groupBy(*by, "dimension", "label")
        .agg(*_order_and_logger_counts())
    )
    month = F.when(F.col("dimension") == "month", F.col("label"))
    dimension_window = Window.partitionBy(*by, "dimension").orderBy(
        month.desc(), F.desc("loggers"), "label"
    )
    return counts_df.withColumn(
        "position", F.row_number().over(dimension_window).cast("bigint")
    )


def summarize_cutoff(
    df: DataFrame, cutoff: date, equipment: Sequence[str]
) -> DataFrame:
    """Return four rows per equipment type: before the cutoff, on or after it, undated and total.

    An order can span several buckets, so the total is counted separately rather than summed.
    """
    labels = {
        "before": f"Antes de {cutoff:%d/%m/%Y}",
        "after": f"A partir de {cutoff:%d/%m/%Y}",
        "undated": "Sem data de entrega",
        "total": "Total",
    }
    buckets_df = create_literal_df(
        df.sparkSession,
        [
            (equipment_type, position, *entry)
            for equipment_type in equipment
            for position, entry in enumerate(labels.items(), 1)
        ],
        "equipment string, position int, bucket string, label string",
    )
    counts_df = (
        df.withColumn(
            "bucket", F.explode(F.array(cutoff_bucket(cutoff), F.lit("total")))
        )
        .groupBy("equipment", "bucket")
        .agg(*_order_and_logger_counts())
    )
    return (
        buckets_df.join(counts_df, ["equipment", "bucket"], "left")
        .drop("bucket")
        .fillna(0)
    )
