"""A merge-on-read Parquet table that supports upserts and deletes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtally.operators.grouping import max_row_per_key
from coldtally.operators.joins import lookup_join
from coldtally.operators.skew import HotValues
from coldtally.storage.commits import CommitLog, serialize_schema
from coldtally.storage.paths import Location, unique_name

#: Version columns for a change feed: source timestamp, then change ID.
FEED_ORDER = ("changed_at", "change_id")

#: Version columns for results recomputed by each batch: the latest batch takes precedence.
BATCH_ORDER = ("batch",)

#: Number of change folders at the same compaction level that are compacted into one.
MERGE_WIDTH = 8

_INITIAL_STATE = {"next_batch": 0, "extract": None, "changes": []}


def as_changes(rows: DataFrame, batch: int, deleted: Column | None = None) -> DataFrame:
    """Convert a batch's results to change records for a table versioned by ``BATCH_ORDER``."""
    is_deleted = F.lit(False) if deleted is None else deleted
    return rows.withColumns(
        {"batch": F.lit(batch).cast("bigint"), "is_deleted": is_deleted}
    )


class KeyedTable:
    """An optional base extract plus change folders, merged on read.

    Write cost depends on the batch size, not the table size. A change is a full row with
    ``is_deleted`` and the ``version`` columns. The latest version of a key replaces all of its rows
    in the extract. Deletes are kept as tombstones, so an out-of-order change cannot restore a key.
    """

    def __init__(
        self, root: Location, keys: Sequence[str], version: Sequence[str] = FEED_ORDER
    ):
        self.root = root
        self.keys = list(keys)
        self.version = list(version)
        self._log = CommitLog(root)
        self._commit = self._log.latest() or _INITIAL_STATE

    @property
    def next_batch(self) -> int:
        """The lowest batch ID that has not been merged."""
        return self._commit["next_batch"]

    def create(self, like: DataFrame, extract: DataFrame | None = None) -> "KeyedTable":
        """Create the table if it does not exist, using the schema of ``like`` for its changes."""
        if self._commit is _INITIAL_STATE:
            metadata = None
            if extract is not None:
                metadata = {
                    "folder": self._write(extract, "extract"),
                    "schema": serialize_schema(extract),
                }
            self._record(extract=metadata, schema=serialize_schema(like))
        return self

    def merge(self, changes: DataFrame, batch: int | None = None) -> None:
        """Commit changes as ``batch`` (default: the next one), skipping already merged batches."""
        batch = self.next_batch if batch is None else batch
        if batch < self.next_batch:
            return
        new_entry = {
            "folder": self._write(self._newest(changes), "changes"),
            "merges": 0,
        }
        folders = [*self._commit["changes"], new_entry]
        while len(folders) >= MERGE_WIDTH:
            candidates = folders[-MERGE_WIDTH:]
            if candidates[0]["merges"] != candidates[-1]["merges"]:
                break
            compacted = self._write(self._newest(self._load(candidates)), "changes")
            folders[-MERGE_WIDTH:] = [
                {"folder": compacted, "merges": candidates[0]["merges"] + 1}
            ]
        self._record(next_batch=batch + 1, changes=folders, last=new_entry)

    def extract(self) -> DataFrame:
        """Read the base extract that the table was created with."""
        metadata = self._commit["extract"]
        reader = self.root.spark.read.schema(metadata["schema"])
        return reader.parquet((self.root / metadata["folder"]).path)

    def changes(self) -> DataFrame:
        """Return the latest change per key, including deletes."""
        return self._newest(self._load(self._commit["changes"]))

    def last_changes(self) -> DataFrame:
        """Return the latest change per key in the last merged batch, including deletes."""
        return self._load([self._commit["last"]])

    def news_in(self, changes: DataFrame) -> DataFrame:
        """Filter ``changes`` to those newer than any stored change for the same key."""
        if not self._commit["changes"]:
            return changes
        version = F.struct(*self.version)
        joined = lookup_join(
            changes, self.changes().select(*self.keys, version.alias("_had")), self.keys
        )
        return joined.filter(F.isnull("_had") | (version > F.col("_had"))).drop("_had")

    def read(
        self,
        only: DataFrame | None = None,
        before: int | None = None,
        hot: HotValues | None = None,
    ) -> DataFrame:
        """Return a snapshot of the table, excluding deleted rows.

        ``only`` filters the result with a semi join on all of its columns, applied to the extract
        before any other work. ``before`` reads the table as it was before that batch was merged.
        ``hot`` identifies skewed values in the extract.
        """
        commit = self._commit
        if before is not None:
            commit = next(
                c for c in self._log.newest_first() if c["next_batch"] <= before
            )

        def apply_filter(rows: DataFrame) -> DataFrame:
            return (
                rows
                if only is None
                else lookup_join(rows, only, only.columns, "left_semi", hot)
            )

        # Non-key columns can differ between versions, so only key filters can precede deduplication.
        changes = self._load(commit["changes"])
        can_push_down = only is None or only.columns == self.keys
        latest = self._newest(apply_filter(changes) if can_push_down else changes)
        active = (latest if can_push_down else apply_filter(latest)).filter(
            ~F.col("is_deleted")
        )
        active = active.drop("is_deleted", *BATCH_ORDER)
        if commit["extract"] is None:
            return active
        unchanged = lookup_join(
            apply_filter(self.extract()), latest, self.keys, "left_anti", hot
        )
        return unchanged.unionByName(active, allowMissingColumns=True)

    def _newest(self, changes: DataFrame) -> DataFrame:
        return max_row_per_key(changes, self.keys, self.version)

    def _load(self, folders: list[dict]) -> DataFrame:
        paths = [(self.root / entry["folder"]).path for entry in folders]
        return self.root.spark.read.schema(self._commit["schema"]).parquet(*paths)

    def _write(self, rows: DataFrame, prefix: str) -> str:
        folder = unique_name(prefix)
        rows.write.parquet((self.root / folder).path)
        return folder

    def _record(self, **fields) -> None:
        commit = {**self._commit, **fields}
        self._log.append(commit)
        self._commit = commit
