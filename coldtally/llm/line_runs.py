"""Incremental document frequencies of corpus lines, stored as LSM-style levels of sorted runs.

A run is a Parquet table of (``line``, ``documents``, ``keeper``), bucketed and sorted by line hash.
All runs use the same bucketing, so merge joins against them shuffle only the new batch, and only
once across all runs.
"""

import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtally.operators.grouping import create_literal_df
from coldtally.operators.joins import union_all
from coldtally.operators.skew import shuffle_partitions
from coldtally.storage.commits import CommitLog
from coldtally.storage.paths import Location, OwnedFolder
from coldtally.storage.scratch import pin

_ENTRY_SCHEMA = "line binary, documents bigint, keeper bigint"


class LineFrequencyCounter:
    """Tracks each line's document count (exact up to ``min_documents``) and largest document id.

    When a level reaches ``fan_in`` runs, they are compacted into one run on the next level. The
    folder's commit log lists the current runs, so a later session can resume with the original
    session's settings. Batches are atomic: an interrupted batch leaves the state unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | os.PathLike,
        min_documents: int,
        fan_in: int = 3,
    ):
        if min_documents < 1 or fan_in < 2:
            raise ValueError("min_documents must be at least 1, and fan_in at least 2")
        self._spark = spark
        self._root = Location(spark, folder)
        self._fan_in = fan_in
        self._log = CommitLog(self._root)
        self._written = {}
        settings = {
            "buckets": shuffle_partitions(spark),
            "min_documents": min_documents,
        }
        self._state = self._log.latest() or {**settings, "levels": [], "batches": []}
        if self._state["min_documents"] != min_documents:
            raise ValueError(
                f"{folder} counts up to {self._state['min_documents']} documents"
            )
        self._is_frequent = F.col("documents") >= min_documents

    @property
    def levels(self) -> list[list[str]]:
        """The run names on each level, starting with the newest and smallest level."""
        return [list(level) for level in self._state["levels"]]

    def add(self, lines: DataFrame, batch_id: str) -> None:
        """Ingest (``line``, ``doc_id``) rows of new documents. Idempotent for a given ``batch_id``.

        A line is skipped if an existing run already records it as frequent with a ``keeper`` id at
        least as large as this batch's. The remaining lines are written as a new run.
        """
        if batch_id in self._state["batches"]:
            return
        entries = (
            lines.select("line", F.col("doc_id").cast("bigint"))
            .distinct()
            .groupBy("line")
            .agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
            .repartition(self._state["buckets"], "line")
        )
        levels, compacted_runs = self.levels or [[]], []
        with self._opened([name for level in levels for name in level]) as runs:
            for run in runs:
                frequent_lines = run.filter(self._is_frequent).selectExpr(
                    "line seen", "keeper holder"
                )
                is_redundant = F.expr(
                    "line = seen AND (keeper IS NULL OR keeper <= holder)"
                )
                entries = entries.join(
                    frequent_lines.hint("merge"), is_redundant, "left_anti"
                )
            levels[0].append(self._write(entries))

        for level_index, level in enumerate(levels):
            if len(level) >= self._fan_in:
                if level_index + 1 == len(levels):
                    levels.append([])
                with self._opened(level) as runs:
                    levels[level_index + 1].append(self._write(self._merge(runs)))
                compacted_runs += level
                level.clear()

        state = {
            **self._state,
            "levels": levels,
            "batches": [*self._state["batches"], batch_id],
        }
        self._log.append(state)
        self._state = state
        # Runs written by earlier sessions are left to the storage retention policy.
        for name in self._written.keys() & compacted_runs:
            self._written.pop(name).discard()

    def frequent(self) -> DataFrame:
        """Return a pinned DataFrame of the lines found in at least ``min_documents`` documents.

        The returned counts are lower bounds.
        """
        with self._opened([name for level in self.levels for name in level]) as runs:
            return pin(self._merge(runs).filter(self._is_frequent))

    def _merge(self, runs: Sequence[DataFrame]) -> DataFrame:
        def aggregate_by_line(entries: DataFrame) -> DataFrame:
            aggregates = F.sum("documents").alias("documents"), F.max("keeper").alias(
                "keeper"
            )
            return entries.groupBy("line").agg(*aggregates)

        # Spark 4.1 plans a union of bare bucketed scans per bucket but does not execute it that
        # way, leaving lines unmerged. Aggregating each scan before the union works around this.
        return aggregate_by_line(
            union_all(
                map(
                    aggregate_by_line,
                    runs or [create_literal_df(self._spark, [], _ENTRY_SCHEMA)],
                )
            )
        )

    def _write(self, entries: DataFrame) -> str:
        folder = OwnedFolder(self._root, "run")
        with self._table_name() as table:
            writer = entries.write.format("parquet").option("path", folder.absolute)
            writer.bucketBy(self._state["buckets"], "line").sortBy("line").saveAsTable(
                table
            )
        self._written[folder.name] = folder
        return folder.name

    @contextmanager
    def _opened(self, run_names: Sequence[str]) -> Iterator[list[DataFrame]]:
        """Temporarily register the runs as tables, as Spark reads bucketing only from its catalog."""
        bucket_spec = f"CLUSTERED BY (line) SORTED BY (line) INTO {self._state['buckets']} BUCKETS"
        with ExitStack() as stack:
            tables = [stack.enter_context(self._table_name()) for _ in run_names]
            for table, name in zip(tables, run_names, strict=True):
                statement = f"CREATE TABLE {table} ({_ENTRY_SCHEMA}) USING parquet {bucket_spec} LOCATION :path"
                self._spark.sql(statement, {"path": (self._root / name).absolute})
            yield [self._spark.table(table) for table in tables]

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique external table name and drop the table on exit, keeping its files."""
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")
