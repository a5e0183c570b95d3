import random

from coldtally.operators.grouping import create_literal_df
from coldtally.storage import keyed
from coldtally.storage.appended import AppendOnlyTable
from coldtally.storage.commits import CommitLog
from coldtally.storage.keyed import KeyedTable
from tests.support.results import sort_rows, sorted_rows
from tests.support.stops import stopping

CHANGES_SCHEMA = "key string, version int, value string, is_deleted boolean"
EXTRACT = [
    ("a", "old"),
    ("a", "copy"),
    ("b", "old"),
    (None, "keyless"),
    (None, "keyless"),
]


def create_keyed_table(folder) -> KeyedTable:
    extract_df = create_literal_df(folder.spark, EXTRACT, "key string, value string")
    return KeyedTable(folder, ["key"], ["version"]).create(changes(folder), extract_df)


def changes(folder, *rows):
    return create_literal_df(folder.spark, rows, CHANGES_SCHEMA)


def content(table: KeyedTable, **read_options) -> list[tuple]:
    return sorted_rows(table.read(**read_options), "key", "value")


def test_merge_replaces_all_rows_for_matching_keys_only(folder):
    table = create_keyed_table(folder)
    table.merge(changes(folder, ("a", 1, "new", False), ("c", 1, None, True)))
    assert content(table) == sort_rows([("a", "new"), *EXTRACT[2:]])
    assert content(table, before=0) == sort_rows(EXTRACT)
    assert content(
        table, only=create_literal_df(folder.spark, [("b",)], "key string")
    ) == [("b", "old")]


def test_out_of_order_batches_converge_to_latest_version_per_key(folder, monkeypatch):
    monkeypatch.setattr(keyed, "MERGE_WIDTH", 3)
    rng = random.Random(4)
    change_feed = [
        (rng.choice("abcdefgh"), n, f"v{n}", rng.random() < 0.4) for n in range(40)
    ]
    latest_by_key = {key: (value, deleted) for key, _, value, deleted in change_feed}
    active_rows = [
        (key, value) for key, (value, deleted) in latest_by_key.items() if not deleted
    ]
    rng.shuffle(change_feed)
    for start in range(0, 40, 4):
        create_keyed_table(folder).merge(
            changes(folder, *change_feed[start : start + 5])
        )
    assert content(create_keyed_table(folder)) == sort_rows(active_rows + EXTRACT[3:])
    assert [entry["merges"] for entry in CommitLog(folder).latest()["changes"]] == [
        2,
        0,
    ]


def test_merge_is_atomic_and_idempotent_per_batch(folder):
    table = create_keyed_table(folder)
    with stopping(CommitLog, "append"):
        table.merge(changes(folder, ("b", 1, "first", False)), batch=0)
    assert content(create_keyed_table(folder)) == sort_rows(EXTRACT)
    create_keyed_table(folder).merge(changes(folder, ("b", 1, "first", False)), batch=0)
    create_keyed_table(folder).merge(changes(folder, ("b", 2, "again", False)), batch=0)
    assert ("b", "first") in content(create_keyed_table(folder))


def test_append_is_atomic_and_idempotent_per_batch(spark, folder):
    AppendOnlyTable(folder).append(spark.range(2), batch=0)
    with stopping(CommitLog, "append"):
        AppendOnlyTable(folder).append(spark.range(2, 4), batch=1)
    assert AppendOnlyTable(folder).read().count() == 2
    for _ in range(2):
        AppendOnlyTable(folder).append(spark.range(2, 4), batch=1)
    assert sorted_rows(AppendOnlyTable(folder).read()) == [(0,), (1,), (2,), (3,)]
