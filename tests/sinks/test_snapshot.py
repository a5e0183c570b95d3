from pathlib import Path

import pytest

from coldtally.operators.grouping import create_literal_df
from coldtally.sinks import snapshot
from coldtally.sinks.snapshot import SnapshotError, SnapshotStore
from coldtally.storage.commits import CommitLog
from tests.support.results import sorted_rows
from tests.support.stops import stopping


def datasets(spark, mode: str) -> dict:
    schema = "modal string, dias int"
    return {
        "stage": create_literal_df(spark, [(mode, 2)], schema),
        "sla": create_literal_df(spark, [], schema),
    }


def test_json_is_compact_and_preserves_non_ascii_text(spark, folder):
    SnapshotStore(folder).save(datasets(spark, "Rodoviário"))
    json_bytes = b"".join(
        path.read_bytes() for path in Path(folder).glob("*/stage/*.json")
    )
    assert json_bytes.decode() == '{"modal":"Rodoviário","dias":2}\n'


def test_previous_snapshot_is_retained_as_backup(spark, folder):
    store = SnapshotStore(folder)
    store.save(datasets(spark, "old"))
    store.save(datasets(spark, "new"))
    assert sorted_rows(store.read("stage")) == [("new", 2)]
    assert sorted_rows(store.read("stage", versions_back=1)) == [("old", 2)]
    with pytest.raises(SnapshotError):
        store.read("stage", versions_back=2)


def test_read_back_validation_rejects_corrupt_snapshot(spark, folder, monkeypatch):
    store = SnapshotStore(folder)
    original_read = snapshot._read
    store.save(datasets(spark, "old"))
    # Simulate corruption that changes one value but preserves the row count.
    monkeypatch.setattr(
        snapshot, "_read", lambda *args: original_read(*args).replace("new", "n3w")
    )
    with pytest.raises(SnapshotError, match="reads back as"):
        store.save(datasets(spark, "new"))
    assert sorted_rows(store.read("stage")) == [("old", 2)]


def test_save_is_atomic_and_retry_adds_no_duplicates(spark, folder):
    store = SnapshotStore(folder)
    store.save(datasets(spark, "old"))
    with stopping(CommitLog, "append"):
        store.save(datasets(spark, "new"))
    assert sorted_rows(store.read("stage")) == [("old", 2)]
    store.save(datasets(spark, "new"))
    assert sorted_rows(store.read("stage")) == [("new", 2)]
