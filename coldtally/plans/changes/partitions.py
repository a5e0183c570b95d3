"""Partition-level refresh of a stage table partitioned by delivery month."""

import json
from collections import Counter
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtally.functions.text import default_if_empty, has_pair
from coldtally.functions.times import month_label
from coldtally.operators.grouping import create_literal_df, max_row_per_key
from coldtally.operators.joins import lookup_join
from coldtally.operators.reconcile import reconcile, with_pair_keys
from coldtally.operators.tasks import run_concurrently
from coldtally.sources.schemas import SCHEMAS, STAGE_COLUMNS
from coldtally.sources.tables import Source
from coldtally.storage.keyed import FEED_ORDER
from coldtally.storage.paths import Location, replacing, unique_name
from coldtally.storage.scratch import output_folder, pin
from coldtally.vocabulary import PAIR_KEYS

_RESULT_SCHEMA = (
    "folder string, rows_before bigint, rows_removed bigint, rows_added bigint,"
    " rows_after bigint, rewritten boolean"
)


def month_partition_refresh(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Apply the stage feed to ``<output>/stage_by_month``, overwriting only affected partitions.

    The table is plain partitioned Parquet, created from the extract on the first run. Returns the
    row counts of each partition before and after the refresh.
    """
    recon = reconcile(spark, source)
    tables, hot_keys = recon.tables, recon.hot_keys
    stage = MonthlyStage(output_folder(spark, output) / "stage_by_month")
    feed = with_pair_keys(tables["stage_changes"]).filter(has_pair())
    _, changes = run_concurrently(
        spark,
        [
            lambda: stage.open(tables["shipment_stage"]),
            lambda: pin(
                _with_partition_folder(max_row_per_key(feed, PAIR_KEYS, FEED_ORDER))
            ),
        ],
    )
    existing = with_pair_keys(stage.read())
    upserts = changes.filter("NOT is_deleted")
    dfs_to_count = (
        existing,
        lookup_join(existing, changes, PAIR_KEYS, "left_semi", hot_keys),
        upserts,
    )
    before, removed, added = run_concurrently(
        spark, (partial(_count_rows_per_partition, df) for df in dfs_to_count)
    )

    affected_partitions = sorted(removed | added)
    unchanged = lookup_join(
        existing.filter(F.col("folder").isin(affected_partitions)),
        changes,
        PAIR_KEYS,
        "left_anti",
        hot_keys,
    )
    stage.replace(
        affected_partitions,
        unchanged.select(STAGE_COLUMNS).union(upserts.select(STAGE_COLUMNS)),
    )

    after = _count_rows_per_partition(stage.read())
    summary_rows = [
        (
            name,
            before[name],
            removed[name],
            added[name],
            after[name],
            name in affected_partitions,
        )
        for name in sorted(before | after)
    ]
    return create_literal_df(spark, summary_rows, _RESULT_SCHEMA)


def _with_partition_folder(rows: DataFrame) -> DataFrame:
    delivery_month = default_if_empty(month_label("delivered_at"), F.lit("undated"))
    partition_value = F.when(F.col("is_delivered"), delivery_month).otherwise(
        "in_transit"
    )
    return rows.withColumn("folder", partition_value)


def _count_rows_per_partition(rows: DataFrame) -> Counter:
    """Count rows per partition. Safe to collect, as there is about one partition per month."""
    return Counter(dict(rows.groupBy("folder").count().collect()))


class MonthlyStage:
    """Stage rows in ``folder=<yyyy-MM>``, ``folder=undated`` and ``folder=in_transit``.

    New contents for several folders are prepared in full before the first is swapped. If a run
    stops among the swaps, the next one completes them before it reads anything.
    """

    def __init__(self, root: Location):
        self.root = root
        self._prepared = root.parent / f"_prepared-{root.name}"

    def open(self, extract: DataFrame) -> None:
        """Create the table from the extract if it is missing; complete any interrupted refresh."""
        if not self.root.exists():
            with replacing(self.root) as temp_dir:
                self._write(extract, temp_dir)
        if self._prepared.exists():
            self._swap()

    def read(self) -> DataFrame:
        schema = f"{SCHEMAS['shipment_stage'].ddl}, folder string"
        return self.root.spark.read.schema(schema).parquet(self.root.path)

    def replace(self, partitions: list[str], rows: DataFrame) -> None:
        """Overwrite the given partitions with ``rows``, dropping any that end up empty."""
        with replacing(self._prepared) as temp_dir:
            self._write(rows, temp_dir / "new")
            empty_partitions = {f"folder={name}" for name in partitions} - set(
                (temp_dir / "new").names()
            )
            (temp_dir / "emptied.json").create_text(
                json.dumps(sorted(empty_partitions))
            )
        self._swap()

    def _swap(self) -> None:
        new_dir = self._prepared / "new"
        old_dir = self._prepared / "old"
        new_partitions = [
            name for name in new_dir.names() if name.startswith("folder=")
        ]
        for name in new_partitions + json.loads(
            (self._prepared / "emptied.json").read_text()
        ):
            if (self.root / name).exists():
                (self.root / name).move_to(old_dir / name)
            if name in new_partitions:
                (new_dir / name).move_to(self.root / name)
        self._prepared.move_to(
            self.root.parent / "_previous" / unique_name(self.root.name)
        )

    @staticmethod
    def _write(rows: DataFrame, target: Location) -> None:
        # Rebalance to avoid small files and to split any month too large for one task.
        balanced = _with_partition_folder(rows).hint("rebalance", "folder")
        balanced.write.partitionBy("folder").parquet(target.path)
