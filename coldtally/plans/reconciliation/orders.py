"""Find orders and pairs that appear on only one side of the reconciliation."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtally.functions.text import has_pair
from coldtally.operators.joins import lookup_join
from coldtally.operators.reconcile import reconcile
from coldtally.sources.tables import Source
from coldtally.vocabulary import PAIR_KEYS, SYOS


def registered_orders(spark: SparkSession, source: Source) -> DataFrame:
    """List the orders for which the registry has at least one device with a serial."""
    return reconcile(spark, source).registry.registered_orders


def unregistered_orders(
    spark: SparkSession, source: Source, *, equipment: str = SYOS
) -> DataFrame:
    """List the orders with pending loggers of the given equipment type and no registrations."""
    recon = reconcile(spark, source)
    # Every delivered row of such an order is pending, so no pair-level join is needed.
    delivered_orders = (
        recon.delivered_of(equipment).select("order_key").dropna().distinct()
    )
    return delivered_orders.join(
        recon.registry.registered_orders, "order_key", "left_anti"
    )


def registry_only_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Find order-logger pairs that are in the registry but not in the stage."""
    return reconcile(spark, source).registry_only_pairs


def order_completeness(spark: SparkSession, source: Source) -> DataFrame:
    """Count each order's registered, pending, in-transit and registry-only pairs, and grade it."""
    is_delivered = F.col("is_delivered")
    is_registered = F.isnotnull("registrations")
    orders = (
        reconcile(spark, source)
        .all_pairs.groupBy("order_key")
        .agg(
            F.count_if(is_delivered & is_registered).alias("registered_pairs"),
            F.count_if(is_delivered & ~is_registered).alias("pending_pairs"),
            F.count_if(~is_delivered).alias("transit_pairs"),
            F.count_if(is_delivered.isNull()).alias("extra_pairs"),
        )
    )
    none_registered = F.col("registered_pairs") == 0
    none_pending = F.col("pending_pairs") == 0
    grade = (
        F.when(
            none_registered & none_pending & (F.col("transit_pairs") == 0),
            "registry_only",
        )
        .when(none_registered & none_pending, "in_transit")
        .when(none_pending, "complete")
        .when(none_registered, "nothing_matched")
        .otherwise("incomplete")
    )
    return orders.withColumn("grade", grade)


def pending_causes(spark: SparkSession, source: Source) -> DataFrame:
    """Label each pending row with the first reason it fails to match a registration."""
    recon = reconcile(spark, source)
    upper_keys = {f"upper_{key}": F.upper(key) for key in PAIR_KEYS}
    registry = recon.registry
    upper_pairs = (
        registry.registrations.withColumns(upper_keys).select(*upper_keys).distinct()
    )
    upper_pairs = upper_pairs.withColumn("in_other_case", F.lit(True))
    orders = (
        registry.orders.select("order_key", F.lit(False).alias("has_items"))
        .unionByName(registry.registered_orders.withColumn("has_items", F.lit(True)))
        .groupBy("order_key")
        .agg(F.max("has_items").alias("has_items"))
    )
    devices = registry.devices.select(
        "logger_key", F.lit(True).alias("device_known")
    ).distinct()

    hot = recon.hot_keys
    hot_upper = {
        f"upper_{key}": [v and v.upper() for v in hot.by_column[key]]
        for key in PAIR_KEYS
    }
    rows = recon.pending.withColumns(upper_keys)
    rows = lookup_join(
        rows, upper_pairs, list(upper_keys), hot=replace(hot, by_column=hot_upper)
    )
    rows = lookup_join(
        lookup_join(rows, orders, ["order_key"], hot=hot),
        devices,
        ["logger_key"],
        hot=hot,
    )
    cause = (
        F.when(~has_pair(), "blank_key")
        .when(F.col("in_other_case"), "case_mismatch")
        .when(F.isnull("has_items"), "order_unknown")
        .when(~F.col("has_items"), "order_empty")
        .when(F.isnull("device_known"), "device_unknown")
        .otherwise("pair_missing")
    )
    return rows.select("site_id", "order_code", "logger", cause.alias("cause"))
