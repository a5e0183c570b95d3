"""Scratch space in the cluster's shared checkpoint folder."""

import re
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from coldtally.storage.paths import Location, OwnedFolder

_BYTES_PER_TASK = 1 << 20
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_run_folders: dict[str, OwnedFolder] = {}
_pinned: WeakKeyDictionary[DataFrame, OwnedFolder] = WeakKeyDictionary()
_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session that runs in a single process may go without; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.mkdtemp(prefix="coldtally-")


def new_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Return a unique path inside this application's scratch folder."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _run_folders:
            shared_root = Location(spark, shared_folder(spark))
            _run_folders[app_id] = OwnedFolder(shared_root, "coldtally")
        return OwnedFolder(Location(spark, _run_folders[app_id]), prefix)


def output_folder(spark: SparkSession, output: str | None) -> Location:
    """Resolve a job's output folder, defaulting to a new scratch folder."""
    return Location(spark, output) if output else new_scratch_folder(spark, "output")


def pin(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Materialize ``df`` as a Parquet table in scratch space.

    Unlike a cache, the table survives executor loss. It truncates the lineage, allows column
    pruning, and gives the optimizer accurate size statistics.

    ``like`` is a materialized table of similar or greater size, used to coalesce the output. This
    avoids writing a small table as one tiny file per shuffle partition.
    """
    if like is not None:
        size_bytes = int(
            like._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        )
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        df = df.coalesce(max(size_bytes // _BYTES_PER_TASK, parallelism))
    folder = new_scratch_folder(df.sparkSession, "pinned")
    materialized = folder.store(df)
    with _lock:
        _pinned[materialized] = folder
    return materialized


def unpin(*tables: DataFrame) -> None:
    """Delete tables created by ``pin``, ignoring others. Call only after their last read."""
    with _lock:
        folders = [_pinned.pop(table) for table in tables if table in _pinned]
    for folder in folders:
        folder.discard()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each action in the block completes.

    A job with several materialized steps then needs only the shuffle space of its largest step.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def release_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch folder, invalidating DataFrames that read from it."""
    with _lock:
        folder = _run_folders.pop(spark.sparkContext.applicationId, None)
    if folder:
        folder.discard()
