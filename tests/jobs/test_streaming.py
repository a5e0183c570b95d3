"""Tests for streaming jobs under mid-batch failures, restarts and late-arriving data."""

import random
from pathlib import Path

import pytest

from coldtally.definitions import get_reference_sql
from coldtally.streaming.pages import stream_page_ingest
from coldtally.streaming.reconciliation import (
    stream_pending_reconcile,
    stream_sla_breach_alerts,
)
from coldtally.streaming.registrations import stream_registration_sessions
from tests.support.results import sorted_rows, truth
from tests.support.tables import (
    parse_time,
    change,
    registry,
    shipment,
    write_file,
    write_tables,
)

FEEDS = ("stage_changes", "registry_changes")
STREAMING_JOB_INPUTS = {
    "stream_stage_upsert": FEEDS[:1],
    "stream_feed_cleaning": FEEDS[:1],
    "stream_pending_reconcile": FEEDS,
    "stream_sla_breach_alerts": FEEDS,
    "stream_daily_registrations": ("registry_items",),
    "stream_registration_sessions": ("registry_items",),
    "stream_page_ingest": ("dashboard_pages",),
}


def uncommit_last_batch(output_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's writes and commit."""
    commits_dir = output_dir / "checkpoint/commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_late_arriving_registration_within_sla_retracts_alert(spark, tmp_path, folder):
    delivery = change(1, "07-03", shipment("A", "S1", delivered="07-03 10:00"))
    source = write_tables(
        tmp_path, FEEDS, stage_changes=[delivery], **registry(("A", "S1", None))
    )

    def count_alerts(as_of: str) -> int:
        return stream_sla_breach_alerts(
            spark, source, clock=parse_time(as_of), output=folder.path
        ).count()

    assert (count_alerts("07-05 23:59"), count_alerts("07-06")) == (0, 1)
    item = {
        "item_id": 9,
        "fk_order": 1,
        "fk_device": 1,
        "included_at": parse_time("07-05 23:59"),
    }
    late_changes = [change(2, "07-05", item, received="07-20")]
    write_file(
        tmp_path / "registry_changes.parquet/late.parquet",
        "registry_changes",
        late_changes,
    )
    assert count_alerts("07-21") == 0


def test_late_arriving_item_merges_two_sessions(spark, tmp_path, folder):
    items = [
        (1, 7, 1, parse_time("05-01 23:40")),
        (2, 7, None, parse_time("05-02 00:40")),
    ]
    items.append((3, 7, 1, parse_time("05-02 01:10:00.000001")))
    source = write_tables(tmp_path, ("registry_items",), registry_items=items)
    assert stream_registration_sessions(spark, source, output=folder.path).count() == 3
    late_items = [(4, 7, 1, parse_time("05-02 00:10"))]
    write_file(
        tmp_path / "registry_items.parquet/late.parquet", "registry_items", late_items
    )
    sessions_df = stream_registration_sessions(spark, source, output=folder.path)
    assert sorted_rows(sessions_df, "items", "without_device") == [(1, 0), (3, 1)]
