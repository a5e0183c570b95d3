"""Matching rows and summary metrics for each saved filter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtally import defaults
from coldtally.functions.text import or_empty
from coldtally.operators.filters import filter_sla, filter_stage, load_saved_filters
from coldtally.operators.grouping import percentage
from coldtally.operators.reconcile import reconcile
from coldtally.plans.dashboard.records import SLA_LABELS, sla_status
from coldtally.sources.tables import Source
from coldtally.vocabulary import IN_TRANSIT, PAIR_KEYS, PENDING, REGISTERED


def stage_filter(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stage rows that match each saved filter."""
    recon = reconcile(spark, source)
    return filter_stage(
        recon.labelled(recon.shipments), load_saved_filters(recon.tables)
    ).select(
        "filter_id",
        "order_code",
        "logger",
        "state",
        "status",
        "equipment",
        "mode_label",
        "thermal_type",
        F.col("filter_date").alias("stage_date"),
    )


def sla_filter(
    spark: SparkSession, source: Source, *, deadline_days: int = defaults.DEADLINE_DAYS
) -> DataFrame:
    """Return the SLA items that match each saved filter."""
    recon = reconcile(spark, source)
    items = recon.sla_items(*SLA_LABELS, deadline_days=deadline_days)
    return filter_sla(items, load_saved_filters(recon.tables)).select(
        "filter_id",
        "item_id",
        *PAIR_KEYS,
        or_empty("client").alias("client"),
        F.col("filter_date").alias("delivered_date"),
        sla_status().alias("status_sla"),
    )


def filter_totals(
    spark: SparkSession, source: Source, *, deadline_days: int = defaults.DEADLINE_DAYS
) -> DataFrame:
    """Compute summary counts and the on-time rate per saved filter, even if no rows match."""
    recon = reconcile(spark, source).for_several_outputs(*SLA_LABELS)
    filters = load_saved_filters(recon.tables)
    status = F.col("status")
    shipment_counts = (
        filter_stage(recon.labelled(recon.shipments), filters)
        .groupBy("filter_id")
        .agg(
            F.count_if(status == REGISTERED).alias("registered_rows"),
            F.count_if(status == PENDING).alias("pending_rows"),
            F.count_if(status == IN_TRANSIT).alias("transit_rows"),
            F.count_distinct(F.when(status == PENDING, or_empty("order_code"))).alias(
                "pending_orders"
            ),
        )
    )
    sla_counts = (
        filter_sla(recon.sla_items(*SLA_LABELS, deadline_days=deadline_days), filters)
        .groupBy("filter_id")
        .agg(F.count("*").alias("sla_items"), F.count_if("on_time").alias("on_time"))
    )
    return (
        recon.tables["dashboard_filters"]
        .select("filter_id")
        .join(shipment_counts, "filter_id", "left")
        .join(sla_counts, "filter_id", "left")
        .fillna(0)
        .withColumn("on_time_pct", percentage("on_time", "sla_items"))
    )
