"""Item-level SLA metrics and basic aggregates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtally import defaults
from coldtally.functions.text import (
    alphabetical_sort_keys,
    chart_equipment,
    chart_label,
)
from coldtally.functions.times import month_label
from coldtally.operators.grouping import explode_matches, unpivot_values, percentage
from coldtally.operators.joins import lookup_join
from coldtally.operators.reconcile import reconcile
from coldtally.operators.windows import SplitWindow
from coldtally.sources.tables import Source
from coldtally.vocabulary import ARES_TYPES, PAIR_KEYS


def item_counts(total_alias: str, on_time_alias: str = "on_time") -> list[Column]:
    """Return aggregate expressions for total and on-time SLA item counts with the given aliases."""
    return [F.count("*").alias(total_alias), F.count_if("on_time").alias(on_time_alias)]


def sla_measure(
    spark: SparkSession, source: Source, *, deadline_days: int = defaults.DEADLINE_DAYS
) -> DataFrame:
    """Return each registration's days since delivery and whether it met the deadline."""
    recon = reconcile(spark, source)
    return recon.sla_items(
        "equipment", "mode_label", deadline_days=deadline_days
    ).select(
        "item_id",
        *PAIR_KEYS,
        "client",
        "equipment",
        "mode_label",
        F.col("delivery_time").alias("delivered_at"),
        "included_at",
        F.col("days").alias("days_to_include"),
        F.col("on_time").alias("within_sla"),
    )


def sla_exclusion_impact(
    spark: SparkSession, source: Source, *, deadline_days: int = defaults.DEADLINE_DAYS
) -> DataFrame:
    """Count the total and late items that each excluded order removes from the SLA."""
    recon = reconcile(spark, source)
    registry = recon.registry
    excluded_df = lookup_join(
        registry.orders, registry.excluded_orders, ["order_key"], "left_semi"
    )
    removed_counts_df = (
        recon.timed(
            registry.resolved(registry.items, orders=excluded_df),
            deadline_days=deadline_days,
        )
        .groupBy("order_key")
        .agg(
            F.count("*").alias("removed_items"),
            F.count_if(~F.col("on_time")).alias("removed_late"),
        )
    )
    return registry.excluded_orders.join(removed_counts_df, "order_key", "left").fillna(
        0
    )


def sla_rate_by_month(
    spark: SparkSession, source: Source, *, deadline_days: int = defaults.DEADLINE_DAYS
) -> DataFrame:
    """Compute the percentage of Ares loggers registered on time for each delivery month."""
    return (
        reconcile(spark, source)
        .sla_items("equipment", deadline_days=deadline_days)
        .filter(F.col("equipment").isin(ARES_TYPES))
        .groupBy(chart_label(month_label("delivery_time")).alias("label"))
        .agg(*item_counts("total"))
        .withColumn("on_time_pct", percentage("on_time", "total"))
    )


def sla_breakdown(
    spark: SparkSession, source: Source, *, deadline_days: int = defaults.DEADLINE_DAYS
) -> DataFrame:
    """Count on-time and late items by equipment, mode, month and client, overall and for Ares."""
    recon = reconcile(spark, source)
    items_df = recon.sla_items("equipment", "mode_label", deadline_days=deadline_days)
    dimensions = {
        "equipment": chart_equipment("equipment"),
        "mode_label": "mode_label",
        "delivered_month": month_label("delivery_time"),
        "client": "client",
    }
    is_ares = F.col("equipment").isin(ARES_TYPES).alias("is_ares")
    value_counts_df = (
        items_df.select(
            is_ares, "on_time", unpivot_values(dimensions, "field", "value")
        )
        .groupBy("is_ares", "field", "value")
        .agg(*item_counts("total", "dentro"))
    )
    counts_df = (
        explode_matches(
            value_counts_df, "scope", {"all": F.lit(True), "ares": F.col("is_ares")}
        )
        .groupBy("scope", "field", chart_label("value").alias("label"))
        .agg(F.sum("total").alias("total"), F.sum("dentro").alias("dentro"))
        .withColumn("fora", F.col("total") - F.col("dentro"))
    )
    return SplitWindow(
        counts_df, ["scope", "field"], alphabetical_sort_keys("label")
    ).row_number("position")
