"""A commit log that tracks which folders make up a stored dataset.

Data is written to a new folder first and the commit record last, so a run that fails in between
leaves no changes visible to readers.
"""

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame

from coldtally.storage.paths import Location


def serialize_schema(df: DataFrame) -> str:
    """Serialize the schema as nullable DDL, to be stored in a commit and passed to a reader."""
    return df.schema.toNullable().toDDL()


class CommitLog:
    """Sequentially numbered JSON commits under ``<root>/_commits``. Supports one writer at a time."""

    def __init__(self, root: Location):
        self._folder = root / "_commits"

    def _names(self) -> list[str]:
        return [name for name in self._folder.names() if name.endswith(".json")]

    def newest_first(self) -> Iterator[dict]:
        for name in reversed(self._names()):
            yield json.loads((self._folder / name).read_text())

    def latest(self) -> dict | None:
        return next(self.newest_first(), None)

    def append(self, commit: dict) -> None:
        file_names = self._names()
        next_version = (
            int(file_names[-1].removesuffix(".json")) + 1 if file_names else 0
        )
        (self._folder / f"{next_version:012d}.json").create_text(json.dumps(commit))
