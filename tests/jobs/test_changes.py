"""Tests for change feed merges under interruption, restart and replay."""

from pathlib import Path

import pytest

from coldtally.plans.changes.merges import stage_merge_changes
from coldtally.plans.changes.partitions import MonthlyStage, month_partition_refresh
from coldtally.plans.changes.statuses import incremental_reconcile
from coldtally.plans.corrections.backfill import registration_backfill
from coldtally.storage.keyed import BATCH_ORDER, KeyedTable
from coldtally.storage.paths import Location
from coldtally.vocabulary import PAIR_KEYS
from tests.support.results import sorted_rows, truth
from tests.support.stops import stopping
from tests.support.tables import change, registry, shipment, write_tables


def test_merge_handles_out_of_order_changes_across_batches(spark, tmp_path, folder):
    first = [change(1, "07-05", shipment("A", "S1"), deleted=True)]
    second = [
        change(2, "07-01", shipment("A", "S1")),
        change(3, "07-01", shipment("A", "S2")),
    ]
    for feed in (first, second):
        source = write_tables(tmp_path, stage_changes=feed)
        merged_df = stage_merge_changes(spark, source, output=folder.path)
    assert sorted_rows(merged_df, "logger") == [("S2",)]


def test_incremental_reconcile_handles_partial_and_replayed_feeds(
    spark, tmp_path, folder
):
    extracts = registry(
        ("A", "S1", None), ("A", "S1", None), ("A", "S2", None), ("Z", "S3", None)
    )
    extracts["shipment_stage"] = [
        shipment("A", logger) for logger in ("S1", "S2", "S3", "S4")
    ]
    statuses_dir = folder / "statuses"

    def apply_changes(**feeds) -> list[tuple]:
        source = write_tables(tmp_path, **extracts, **feeds)
        diff_df = incremental_reconcile(spark, source, output=folder.path)
        return sorted_rows(diff_df.drop("order_key"))

    first_batch = {
        "registry_changes": [
            change(1, "07-02", {"item_id": 1}, deleted=True),
            change(2, "07-02", {"item_id": 3, "fk_order": 1, "fk_device": 4}),
        ],
        "stage_changes": [change(3, "07-05", shipment("A", "S4"), deleted=True)],
    }
    expected = [("S2", "inserido", "pendente"), ("S3", "pendente", "inserido")]
    expected.append(("S4", "pendente", None))
    with stopping(
        KeyedTable, "merge", lambda table, *_: table.root.path == statuses_dir.path
    ):
        apply_changes(**first_batch)
    assert apply_changes() == expected
    assert apply_changes(**first_batch) == expected

    late_changes = [change(4, "07-01", shipment("A", "S4"), received="07-09")]
    last_item_delete = [change(5, "07-09", {"item_id": 2}, deleted=True)]
    assert apply_changes(
        stage_changes=late_changes, registry_changes=last_item_delete
    ) == [
        ("S1", "inserido", "pendente"),
        *expected,
    ]
    status_rows = sorted_rows(KeyedTable(statuses_dir, PAIR_KEYS, BATCH_ORDER).read())
    assert status_rows == [
        ("A", "S1", "pendente"),
        ("A", "S2", "pendente"),
        ("A", "S3", "inserido"),
    ]


@pytest.mark.parametrize(
    "stop_before", [None, "old/folder=in_transit", "month/folder=2026-05"]
)
def test_only_affected_month_partitions_are_rewritten(
    spark, tmp_path, folder, stop_before
):
    stage = [shipment("A", "S1", delivered="04-30"), shipment("A", "S2")]
    stage += [shipment("A", "S3", is_delivered=False)] * 2
    month_partition_refresh(
        spark, write_tables(tmp_path, shipment_stage=stage), output=folder.path
    )
    table_dir = Path(folder, "stage_by_month")
    unaffected_files = list(table_dir.glob("folder=2026-04/*.parquet"))

    feed = [change(1, "07-01", shipment("A", "S3"))]
    source = write_tables(tmp_path, shipment_stage=stage, stage_changes=feed)
    if stop_before:
        with stopping(
            Location, "move_to", lambda _, target: target.path.endswith(stop_before)
        ):
            month_partition_refresh(spark, source, output=folder.path)
    month_partition_refresh(spark, source, output=folder.path)

    rows = sorted_rows(
        MonthlyStage(Location(spark, table_dir)).read(), "logger", "folder"
    )
    assert rows == [("S1", "2026-04"), ("S2", "2026-05"), ("S3", "2026-05")]
    assert list(table_dir.glob("folder=2026-04/*.parquet")) == unaffected_files
    assert not (table_dir / "folder=in_transit").exists()


def test_backfill_allocates_unused_ids_when_max_id_is_taken(spark, tmp_path):
    tables = registry(("A", "S1", None)) | {
        "registry_items": [{"id": 1}, {"id": 2**63 - 1}]
    }
    source = write_tables(tmp_path, shipment_stage=[shipment("A", "S1")], **tables)
    assert sorted_rows(registration_backfill(spark, source), "new_item_id") == [
        (2**48 + 1,)
    ]
