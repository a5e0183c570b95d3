"""Streaming jobs that aggregate registry items."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldtally.functions.labels import normalize_rule_input
from coldtally.operators.reconcile import reconcile
from coldtally.sources.tables import Source, Tables
from coldtally.storage.keyed import BATCH_ORDER, KeyedTable, as_changes
from coldtally.storage.scratch import output_folder
from coldtally.streaming.runner import (
    BATCHES,
    for_each_batch,
    upsert_stream,
    read_stream,
)

_DAILY_KEYS = ["day", "equipment"]


def stream_daily_registrations(
    spark: SparkSession,
    source: Source,
    *,
    batches: int = BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Maintain registration counts per day and equipment in ``<output>/daily_registrations``.

    Orders and devices are joined per micro-batch, where Spark can split the skewed order key; it
    cannot in a stateful stream. Each batch upserts only the days that have new registrations.
    """
    recon = reconcile(spark, source)
    folder = output_folder(spark, output)
    items = read_stream(recon.tables, "registry_items", folder, batches)

    def aggregate_daily(registrations: DataFrame) -> DataFrame:
        equipment = recon.rules.label("equipment", "serial").alias("equipment")
        return (
            registrations.filter(F.isnotnull("included_at"))
            .withColumn("serial", normalize_rule_input("logger_key"))
            .groupBy(F.to_date("included_at").alias("day"), equipment)
            .agg(
                F.count("*").alias("registrations"),
                F.min("included_at").alias("first_at"),
                F.max("included_at").alias("last_at"),
            )
        )

    daily_table = KeyedTable(folder / "daily_registrations", _DAILY_KEYS, BATCH_ORDER)
    daily_table.create(as_changes(aggregate_daily(recon.registry.resolved(items)), 0))

    def compute_updated_totals(registrations: DataFrame) -> DataFrame:
        totals = (
            aggregate_daily(registrations)
            .withColumn("grew", F.lit(True))
            .unionByName(daily_table.read(), allowMissingColumns=True)
            .groupBy(*_DAILY_KEYS)
            .agg(
                F.sum("registrations").alias("registrations"),
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.max("grew").alias("grew"),
            )
        )
        return totals.filter("grew").drop("grew")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with recon.registry.resolving(batch_df) as registrations:
            daily_table.merge(
                as_changes(compute_updated_totals(registrations), batch_id), batch_id
            )

    for_each_batch(items, folder, process_batch)
    return daily_table.read()


def stream_registration_sessions(
    spark: SparkSession,
    source: Source,
    *,
    gap_minutes: int = 30,
    batches: int = BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Sessionize each order's items, splitting on inactivity longer than ``gap_minutes``.

    The stream maintains totals per order and time slot in ``<output>/slots``. A slot is as long as
    the gap, so its items always share a session, and sessions are built by merging slots. A late
    item updates one slot, and state per order is bounded by the time range, not the item count.
    """
    folder = output_folder(spark, output)
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    minute_of_day = F.hour("included_at") * 60 + F.minute("included_at")
    slot_cols = {
        "day": F.to_date("included_at"),
        "slot": F.floor(minute_of_day / gap_minutes),
    }
    updates = (
        read_stream(Tables.of(spark, source), "registry_items", folder, batches)
        .dropna(subset=["fk_order", "included_at"])
        .withColumns(slot_cols)
        .groupBy("fk_order", *slot_cols)
        .agg(
            F.min("included_at").alias("started_at"),
            F.max("included_at").alias("ended_at"),
            F.count("*").alias("items"),
            F.count_if(F.isnull("fk_device")).alias("without_device"),
        )
    )
    order_window = Window.partitionBy("fk_order").orderBy("started_at")
    idle_time = F.col("started_at") - F.lag("ended_at").over(order_window)
    return (
        upsert_stream(updates, ["fk_order", *slot_cols], folder, "slots")
        .withColumn("sitting", F.count_if(idle_time > gap).over(order_window))
        .groupBy("fk_order", "sitting")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("items").alias("items"),
            F.sum("without_device").alias("without_device"),
        )
        .drop("sitting")
    )
