"""Streaming jobs that process the stage change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtally.functions.labels import LABEL_INPUTS
from coldtally.functions.text import has_pair
from coldtally.operators.reconcile import reconcile, with_pair_keys
from coldtally.sources.tables import Source, Tables
from coldtally.storage.keyed import KeyedTable
from coldtally.storage.scratch import output_folder
from coldtally.streaming.runner import (
    BATCHES,
    run_available_now,
    for_each_batch,
    read_stream,
)
from coldtally.vocabulary import PAIR_KEYS


def stream_stage_upsert(
    spark: SparkSession,
    source: Source,
    *,
    batches: int = BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Upsert the latest state and labels of each pair into ``<output>/shipments``.

    The table resolves the latest version of each key, so the stream is stateless.
    """
    recon = reconcile(spark, source)
    folder = output_folder(spark, output)
    feed = with_pair_keys(read_stream(recon.tables, "stage_changes", folder, batches))
    changes = recon.labelled(feed).select(
        *PAIR_KEYS,
        "change_id",
        "changed_at",
        "site_id",
        "state",
        "collected_at",
        F.col("delivery_time").alias("delivered_at"),
        "is_delivered",
        *LABEL_INPUTS,
        "is_deleted",
    )
    shipments = KeyedTable(folder / "shipments", PAIR_KEYS).create(changes)

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        shipments.merge(batch_df.filter(has_pair()), batch_id)

    for_each_batch(changes, folder, upsert)
    return shipments.read().select(changes.drop("is_deleted").columns)


def stream_feed_cleaning(
    spark: SparkSession,
    source: Source,
    *,
    late_after_hours: int = 48,
    batches: int = BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Deduplicate changes and append them to ``<output>/routed/route=<route>``.

    Routes are ``accepted``, ``late`` and ``no_key``. Lateness is ``received_at - changed_at``.
    Duplicates can arrive arbitrarily late, so every change ID stays in the state store.
    """
    folder = output_folder(spark, output)
    feed = read_stream(Tables.of(spark, source), "stage_changes", folder, batches)
    is_late = F.col("lag_seconds") > late_after_hours * 3600
    routed = (
        with_pair_keys(feed.dropDuplicates(["change_id"]))
        .withColumn(
            "lag_seconds", (F.col("received_at") - F.col("changed_at")).cast("bigint")
        )
        .withColumn(
            "route",
            F.when(~has_pair(), "no_key").when(is_late, "late").otherwise("accepted"),
        )
        .drop("delivery_time")
    )
    target = (folder / "routed").make().path
    writer = (
        routed.writeStream.format("parquet").partitionBy("route").option("path", target)
    )
    run_available_now(writer, folder)
    result = spark.read.schema(routed.schema).parquet(target)
    return result.select("change_id", *PAIR_KEYS, "lag_seconds", "route")
