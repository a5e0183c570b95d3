"""Tests for the stored dashboard snapshot, pages and panels."""

import json
import re
from datetime import date
from pathlib import Path

import pytest

from coldtally.operators.grouping import create_literal_df
from coldtally.plans.dashboard.charts import dashboard_panels
from coldtally.plans.dashboard.snapshot import dashboard_refresh
from coldtally.sinks.snapshot import SnapshotStore
from tests.support.results import sorted_rows
from tests.support.tables import parse_time, page, registry, shipment, write_tables

TEMPLATE = page('{"stale": "};" not even JSON}')


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    stage = [
        shipment("A", f"AR{n}", packaging='Ânfora </script> "}";') for n in range(7)
    ]
    stage += [shipment("B", "SY1", site_id=site) for site in (3, 4)]
    # The malformed pages are synthetic test data.
    pages = [
        (1, 1, parse_time("01-01"), TEMPLATE),
        (2, 1, parse_time("01-02"), TEMPLATE[:60]),
        (3, 2, parse_time("01-01"), page("{}")),
        (4, 3, parse_time("01-01"), page("[]")),
        (
            5,
            5,
            parse_time("01-01"),
            page('{"a":"const stage function render"}', ";</script></html>"),
        ),
    ]
    registry_tables = registry(("A", "AR1", "05-06"), ("Z", "AR1", None))
    tables_dir = tmp_path_factory.mktemp("tables")
    return write_tables(
        tables_dir, shipment_stage=stage, dashboard_pages=pages, **registry_tables
    )


def read_files(directory: Path) -> dict[str, str]:
    return {path.name: path.read_text(encoding="utf-8") for path in directory.iterdir()}


def test_refresh_logs_row_counts(spark, tmp_path, caplog):
    stage = [
        shipment("A", "AR1"),
        shipment("A", "AR2"),
        shipment("A", "AR3", is_delivered=False),
    ]
    source = write_tables(
        tmp_path, shipment_stage=stage, **registry(("A", "AR1", "05-04"))
    )
    with caplog.at_level("INFO", "coldtally"):
        dashboard_refresh(spark, source)
    assert "stage: 3 (2 delivered, 1 in transit), SLA: 1" in caplog.messages


def test_snapshot_applies_parameters_and_stores_them_in_metadata(spark, source, folder):
    params = {
        "stage_min_date": date(2026, 5, 2),
        "sla_min_date": None,
        "deadline_days": 3,
    }
    records_df = dashboard_refresh(
        spark, source, **params, run_time=parse_time("08-09"), output=folder.path
    )
    assert sorted_rows(records_df, "dataset", "dias", "status_sla") == [
        ("sla", 3, "dentro")
    ]
    metadata = SnapshotStore(folder / "snapshots").read("metadata").first()
    assert metadata == ("09/08/2026 00:00", ("2026-05-02", "", 3, "registry", 0), 1)


def test_panels_accept_filters_dataframe(spark, source, folder):
    filters_df = create_literal_df(
        spark, [(7, "ar1")], "filter_id bigint, search_text string"
    )
    dashboard_panels(spark, source, filters=filters_df, output=folder.path)
    panels_df = spark.read.parquet((folder / "panels").path)
    assert sorted_rows(panels_df) == [(7, "sla_month", "2026-05", 1, 0, 1, 1)]
