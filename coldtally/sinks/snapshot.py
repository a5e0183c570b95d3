"""Versioned snapshots of a set of JSON datasets, committed atomically."""

from collections.abc import Mapping
from functools import partial
from itertools import islice

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from coldtally.operators.tasks import run_concurrently
from coldtally.storage.commits import CommitLog, serialize_schema
from coldtally.storage.paths import Location, OwnedFolder

# Repeated field names compress well even at the fastest level.
_FAST_GZIP_OPTIONS = {"zlib.compress.level": "BEST_SPEED"}


class SnapshotError(RuntimeError):
    """Raised when a snapshot is missing or fails read-back verification."""


class SnapshotStore:
    """A store that creates a new version on every save and retains earlier ones as backups.

    ``compression`` is the codec used for writes. Versions written with any codec can be read.
    """

    def __init__(self, root: Location, compression: str = "none"):
        self.root = root
        self._compression = compression
        self._log = CommitLog(root)

    def save(self, datasets: Mapping[str, DataFrame]) -> dict[str, int]:
        """Write the datasets as compact JSON Lines, verify them, then commit the new version.

        Returns the record count of each dataset.
        """
        version_folder = OwnedFolder(self.root, "snapshot")
        write_dataset = partial(_write_and_verify, compression=self._compression)
        write_tasks = [
            partial(write_dataset, df, version_folder / name)
            for name, df in datasets.items()
        ]
        try:
            row_counts = run_concurrently(self.root.spark, write_tasks)
        except Exception:
            version_folder.discard()
            raise
        schemas = {name: serialize_schema(df) for name, df in datasets.items()}
        self._log.append({"folder": version_folder.name, "schemas": schemas})
        return dict(zip(datasets, row_counts, strict=True))

    def read(self, name: str, versions_back: int = 0) -> DataFrame:
        """Read a dataset from the current snapshot, or from ``versions_back`` versions earlier."""
        commit = next(islice(self._log.newest_first(), versions_back, None), None)
        if commit is None:
            raise SnapshotError(f"{self.root} holds no such snapshot")
        return _read(self.root / commit["folder"] / name, commit["schemas"][name])


def _read(folder: Location, schema: str) -> DataFrame:
    return folder.spark.read.schema(schema).json(folder.path, mode="FAILFAST")


def _fingerprint(rows: DataFrame) -> list[Column]:
    checksum = F.sum(F.xxhash64(*rows.columns).cast("decimal(28,0)"))
    return [F.count("*").alias("rows"), checksum.cast("string").alias("checksum")]


def _write_and_verify(rows: DataFrame, folder: Location, compression: str) -> int:
    """Write the rows, verify the output's row count and checksum, and return the count.

    The expected metrics are observed during the write to avoid a second pass over the input.
    """
    observation = Observation()
    writer = rows.observe(observation, *_fingerprint(rows)).write.options(
        **_FAST_GZIP_OPTIONS
    )
    writer.json(folder.path, compression=compression, ignoreNullFields=False)
    actual = (
        _read(folder, serialize_schema(rows)).agg(*_fingerprint(rows)).first().asDict()
    )
    if actual != observation.get:
        raise SnapshotError(
            f"{folder} reads back as {actual}, but {observation.get} was written"
        )
    return actual["rows"]
