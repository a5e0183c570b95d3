"""Backlog breakdowns by category and by order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtally.functions.sketches import distinct_sketch, estimate_distinct_count
from coldtally.functions.text import or_empty
from coldtally.functions.times import month_label
from coldtally.operators.grouping import unpivot_values, top_n_per_key
from coldtally.operators.reconcile import reconcile
from coldtally.operators.skew import shuffle_partitions
from coldtally.sources.tables import Source
from coldtally.storage.paths import publish
from coldtally.storage.scratch import output_folder, pin
from coldtally.vocabulary import ALL_CATEGORIES, PAIR_KEYS

CUBE_DIMENSIONS = [
    "equipment",
    "mode_label",
    "thermal_type",
    "state",
    "delivered_month",
]


def pending_cube(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write a five-dimension cube of logger and distinct order counts to ``<output>/pending_cube``.

    ``rolled_up`` is a grouping id with one bit per dimension rolled up to ``Todos``; the first
    dimension is the most significant bit.

    A plain cube with a distinct count would shuffle every order 32 times. Repartitioning by order
    first lets one task expand and deduplicate an order's grouping sets, so only per-cell counts
    are shuffled afterwards. Each order contributes at most one row per cell, regardless of size.
    """
    recon = reconcile(spark, source)
    display_cols = {
        "state": or_empty("state"),
        "delivered_month": month_label("delivery_time"),
        "order_code": or_empty("order_code"),
    }
    rollup_cols = {
        name: F.when(F.bit_get("rolled_up", F.lit(bit)) == 1, ALL_CATEGORIES).otherwise(
            F.col(name)
        )
        for bit, name in enumerate(reversed(CUBE_DIMENSIONS))
    }
    grouping_ids = F.sequence(F.lit(0), F.lit(2 ** len(CUBE_DIMENSIONS) - 1))
    # Set the partition count explicitly, or AQE would size partitions for the pre-explode rows.
    num_partitions = shuffle_partitions(spark)
    cube = (
        recon.labelled(recon.pending)
        .withColumns(display_cols)
        .groupBy("order_code", *CUBE_DIMENSIONS)
        .count()
        .repartition(num_partitions, "order_code")
        .withColumn("rolled_up", F.explode(grouping_ids))
        .withColumns(rollup_cols)
        .groupBy("order_code", "rolled_up", *CUBE_DIMENSIONS)
        .agg(F.sum("count").alias("loggers"))
        .groupBy("rolled_up", *CUBE_DIMENSIONS)
        .agg(F.sum("loggers").alias("loggers"), F.count("*").alias("orders"))
    )
    return publish(cube, output_folder(spark, output) / "pending_cube")


def top_pending_orders(
    spark: SparkSession, source: Source, *, per_state: int = 10
) -> DataFrame:
    """Return each state's top orders by pending loggers, with their share of the state total."""
    orders = pin(
        reconcile(spark, source)
        .pending.filter(F.isnotnull("order_key"))
        .groupBy(or_empty("state").alias("state"), "order_key")
        .agg(
            F.count("*").alias("loggers"),
            F.min("delivery_time").alias("oldest_delivery"),
        )
    )
    totals = orders.groupBy("state").agg(F.sum("loggers").alias("state_loggers"))
    rank_order = [F.desc("loggers"), F.asc_nulls_last("oldest_delivery"), "order_key"]
    share = (F.col("loggers") / F.col("state_loggers")).alias("state_share")
    return (
        top_n_per_key(orders, ["state"], rank_order, per_state)
        .join(totals, "state")
        .select("state", "position", "order_key", "loggers", "oldest_delivery", share)
    )


def audit_sample(
    spark: SparkSession, source: Source, *, per_group: int = 5, seed: int = 0
) -> DataFrame:
    """Sample pending pairs, stratified by site and equipment, and attach sampling weights.

    Pairs are ranked by a seeded hash of their keys, so the sample does not depend on row order,
    partitioning or retries.
    """
    group_keys = ["site_id", "equipment"]
    pairs = pin(
        reconcile(spark, source)
        .pending_pairs(*group_keys)
        .select(*PAIR_KEYS, *group_keys)
    )
    group_sizes = pairs.groupBy(*group_keys).agg(F.count("*").alias("group_pairs"))
    weight = F.col("group_pairs") / F.least("group_pairs", F.lit(per_group))
    return (
        top_n_per_key(
            pairs,
            group_keys,
            [F.xxhash64(F.lit(seed), *PAIR_KEYS), *PAIR_KEYS],
            per_group,
        )
        .join(group_sizes, group_keys)
        .select(*PAIR_KEYS, *group_keys, "group_pairs", weight.alias("weight"))
    )


def approx_distinct_summaries(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct orders and loggers per status: by state, by collection month and overall.

    Each row is added to one order sketch and one logger sketch. The three groupings merge those
    sketches, which avoids shuffling the keys being counted.
    """
    sketches = (
        reconcile(spark, source)
        .shipments.groupBy(
            "status",
            or_empty("state").alias("state"),
            month_label("collected_at").alias("month"),
        )
        .agg(
            F.count("*").alias("stage_rows"),
            distinct_sketch("order_key").alias("orders"),
            distinct_sketch("logger_key").alias("loggers"),
        )
    )
    dimensions = {"state": "state", "month": "month", "all": F.lit(ALL_CATEGORIES)}
    return (
        sketches.select("*", unpivot_values(dimensions, "dimension"))
        .groupBy("status", "dimension", "label")
        .agg(
            F.sum("stage_rows").alias("stage_rows"),
            estimate_distinct_count("orders").alias("orders_estimate"),
            estimate_distinct_count("loggers").alias("loggers_estimate"),
        )
    )
