"""An append-only Parquet table."""

from pyspark.sql import DataFrame

from coldtally.storage.commits import CommitLog, serialize_schema
from coldtally.storage.paths import Location, unique_name


class AppendOnlyTable:
    """A table with atomic appends, which Spark's plain append mode does not guarantee."""

    def __init__(self, root: Location):
        self.root = root
        self._log = CommitLog(root)
        self._commit = self._log.latest() or {"folders": [], "batch": None}

    @property
    def exists(self) -> bool:
        return bool(self._commit["folders"])

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append the rows. Replaying the most recently committed ``batch`` ID is a no-op."""
        if batch is not None and batch == self._commit["batch"]:
            return
        folder = unique_name("rows")
        df.write.parquet((self.root / folder).path)
        folders = [*self._commit["folders"], folder]
        commit = {"folders": folders, "batch": batch, "schema": serialize_schema(df)}
        self._log.append(commit)
        self._commit = commit

    def read(self) -> DataFrame:
        paths = [(self.root / folder).path for folder in self._commit["folders"]]
        return self.root.spark.read.schema(self._commit["schema"]).parquet(*paths)
