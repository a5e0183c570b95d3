"""Streaming jobs that reconcile the stage and registry change feeds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtally import defaults
from coldtally.functions.text import has_pair
from coldtally.operators.joins import union_all
from coldtally.operators.ledger import Ledger
from coldtally.operators.reconcile import with_pair_keys
from coldtally.operators.registry import Registry
from coldtally.sources.tables import Source, Tables
from coldtally.storage.keyed import BATCH_ORDER, KeyedTable, as_changes
from coldtally.storage.paths import Location, publish
from coldtally.storage.scratch import output_folder, pin, unpin
from coldtally.streaming.runner import BATCHES, for_each_batch, read_stream
from coldtally.vocabulary import PAIR_KEYS, PENDING

_FEEDS = ("stage_changes", "registry_changes")


def _read_combined_feeds(tables: Tables, folder: Location, batches: int) -> DataFrame:
    """Union the two feeds into one stream so that a single checkpoint tracks both."""
    return union_all(
        read_stream(tables, name, folder, batches).select(F.struct("*").alias(name))
        for name in _FEEDS
    )


def _split_feeds(batch_df: DataFrame) -> list[DataFrame]:
    return [batch_df.filter(F.isnotnull(name)).select(f"{name}.*") for name in _FEEDS]


def stream_pending_reconcile(
    spark: SparkSession,
    source: Source,
    *,
    batches: int = BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Maintain the streamed deliveries that have no registration in ``<output>/pending``.

    A registration clears a pair in any arrival order; deleting the last one makes it pending again.
    """
    tables = Tables.of(spark, source)
    folder = output_folder(spark, output)
    ledger = Ledger(tables, folder / "ledger")
    output_cols = [
        *PAIR_KEYS,
        "site_id",
        F.col("delivery_time").alias("delivered_at"),
        "change_id",
    ]
    pending = KeyedTable(folder / "pending", PAIR_KEYS, BATCH_ORDER)
    pending.create(as_changes(ledger.shipments.read().select(output_cols), 0))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_cleared = ~F.col("status").eqNullSafe(PENDING)
        updates = as_changes(
            ledger.apply(*_split_feeds(batch_df), batch_id),
            batch_id,
            deleted=is_cleared,
        )
        pending.merge(
            updates.select(*output_cols, *BATCH_ORDER, "is_deleted"), batch_id
        )

    for_each_batch(_read_combined_feeds(tables, folder, batches), folder, process_batch)
    return pending.read()


def stream_sla_breach_alerts(
    spark: SparkSession,
    source: Source,
    *,
    clock: datetime = defaults.FEED_END,
    deadline_days: int = defaults.DEADLINE_DAYS,
    batches: int = BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Emit one alert for each streamed delivery that was not registered by its deadline.

    ``<output>/earliest`` holds each pair's earliest delivery and registration times, which are
    independent of arrival order. ``<output>/unmet`` holds deliveries with no on-time registration;
    a row is deleted when one is received, however late it arrives. ``<output>/alerts`` holds the
    unmet deliveries that were due before the date of ``clock``.
    """
    tables = Tables.of(spark, source)
    folder = output_folder(spark, output)
    registry = Registry(tables)

    def get_earliest_times(events: DataFrame) -> DataFrame:
        min_times = (
            F.min(name).alias(name) for name in ("delivered_at", "included_at")
        )
        return events.groupBy(*PAIR_KEYS).agg(*min_times)

    def to_unmet_changes(pairs: DataFrame, batch_id: int) -> DataFrame:
        eligible = registry.not_excluded(pairs.filter(F.isnotnull("delivered_at")))
        deadlines = eligible.withColumn(
            "due_date", F.date_add(F.to_date("delivered_at"), deadline_days)
        )
        is_on_time = F.coalesce(
            F.to_date("included_at") <= F.col("due_date"), F.lit(False)
        )
        return as_changes(deadlines, batch_id, deleted=is_on_time).drop("included_at")

    null_timestamp = F.lit(None).cast("timestamp_ntz")
    registered = registry.registrations.withColumn("delivered_at", null_timestamp)
    initial_times = get_earliest_times(registered)
    earliest = KeyedTable(folder / "earliest", PAIR_KEYS, BATCH_ORDER)
    earliest.create(as_changes(initial_times, 0), initial_times)
    unmet = KeyedTable(folder / "unmet", PAIR_KEYS, BATCH_ORDER).create(
        to_unmet_changes(initial_times, 0)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        shipments, items = (
            feed.filter("NOT is_deleted") for feed in _split_feeds(batch_df)
        )
        deliveries = with_pair_keys(shipments).filter(
            has_pair() & F.isnotnull("delivery_time")
        )
        with registry.resolving(items) as registrations:
            events = [
                deliveries.select(*PAIR_KEYS, "delivered_at"),
                registrations.select(*PAIR_KEYS, "included_at"),
            ]
            incoming = pin(get_earliest_times(union_all(events)))
        existing = earliest.read(only=incoming.select(*PAIR_KEYS))
        earliest.merge(
            as_changes(get_earliest_times(incoming.union(existing)), batch_id), batch_id
        )
        unmet.merge(to_unmet_changes(earliest.last_changes(), batch_id), batch_id)
        unpin(incoming)

    for_each_batch(_read_combined_feeds(tables, folder, batches), folder, process_batch)
    return publish(
        unmet.read().filter(F.col("due_date") < clock.date()), folder / "alerts"
    )
