"""Merge the change feeds into stored copies of the stage and registry items tables."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtally.functions.text import has_pair
from coldtally.functions.times import timestamp_ntz_literal
from coldtally.operators.reconcile import with_pair_keys
from coldtally.operators.skew import find_hot_values
from coldtally.operators.tasks import run_concurrently
from coldtally.sources.schemas import STAGE_COLUMNS
from coldtally.sources.tables import Source, Tables
from coldtally.storage.keyed import KeyedTable
from coldtally.storage.paths import publish
from coldtally.storage.scratch import output_folder, pin
from coldtally.vocabulary import PAIR_KEYS


def stage_merge_changes(
    spark: SparkSession, source: Source, *, batches: int = 3, output: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into ``<output>/stage`` and return the merged table.

    The feed is applied in arrival order, in ``batches`` steps. A rerun, after an interruption or
    with a new feed, applies only unmerged changes. Changes with a missing pair key are skipped and
    quarantined in ``<output>/changes_without_pair``.
    """
    tables = Tables.of(spark, source)
    output_dir = output_folder(spark, output)
    extract = with_pair_keys(tables["shipment_stage"]).drop("delivery_time")
    feed = with_pair_keys(tables["stage_changes"]).drop("delivery_time")
    stage = KeyedTable(output_dir / "stage", PAIR_KEYS)
    unmerged = stage.news_in(feed.filter(has_pair()))
    *_, new_changes = run_concurrently(
        spark,
        [
            lambda: stage.create(feed, extract),
            lambda: publish(
                feed.filter(~has_pair()).drop(*PAIR_KEYS),
                output_dir / "changes_without_pair",
            ),
            lambda: pin(unmerged),
        ],
    )
    for batch in _batch_by_arrival(new_changes, batches):
        stage.merge(batch)
    return stage.read(hot=find_hot_values(extract, PAIR_KEYS)).select(STAGE_COLUMNS)


def _batch_by_arrival(feed: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Yield batches of similar size in arrival order, or nothing if the feed is empty."""
    received_at = F.col("received_at")
    quantiles = [(i + 1) / batches for i in range(batches)]
    if cutoffs := feed.agg(F.percentile_approx(received_at, quantiles)).first()[0]:
        for cutoff in sorted(set(cutoffs))[:-1]:
            yield feed.filter(received_at <= timestamp_ntz_literal(cutoff))
            feed = feed.filter(received_at > timestamp_ntz_literal(cutoff))
        yield feed


def registry_merge_changes(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Merge the registry feed into ``<output>/registry_items`` and return the merged table."""
    tables = Tables.of(spark, source)
    extract = tables["registry_items"]
    feed = tables["registry_changes"]
    changes = feed.withColumnRenamed("item_id", "id").drop("received_at")
    items = KeyedTable(output_folder(spark, output) / "registry_items", ["id"])
    items.create(changes, extract).merge(items.news_in(changes))
    return items.read().select(
        *extract.columns, F.col("change_id").alias("last_change_id")
    )
