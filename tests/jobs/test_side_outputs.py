"""Tests for side output tables that jobs write in addition to their returned results."""

from pathlib import Path

import pyarrow.parquet as pq
from coldtally.plans.quality.stage import stage_quality_profile
from coldtally.plans.transfers.files import stage_upload_ingest
from coldtally.storage.appended import AppendOnlyTable
from tests.support.results import sorted_rows, truth
from tests.support.tables import shipment, write_tables


def read_stored_rows(output_dir, table_name: str, *columns: str) -> list[tuple]:
    return sorted_rows(pq.read_table(Path(output_dir, table_name)), *columns)


def test_invalid_rows_are_written_with_failed_checks(spark, tmp_path, folder):
    valid_fields = {"state": "SP", "transport_mode": "rodo", "thermal_range": "2 a 8"}
    stage = [
        shipment("A", "S1", **valid_fields),
        shipment("A ", "S2", "05-09", **valid_fields),
    ]
    stage_quality_profile(
        spark, write_tables(tmp_path, shipment_stage=stage), output=folder.path
    )
    invalid_rows = read_stored_rows(folder, "faulty_rows", "logger", "faults")
    assert invalid_rows == [("S2", ["padded_key", "delivered_before_collected"])]


def test_file_ingestion_is_idempotent(spark, tmp_path, folder):
    # The second line is intentionally malformed.
    lines = [
        (1, "a.csv", 2, "A;S;;;;;;"),
        (1, "a.csv", 3, "A,S"),
        (2, "a.csv", 2, "A;S;;;;;;"),
    ]
    for first_id, batch in ((0, lines[:2]), (10, lines)):
        uploads = [(line_id, *line) for line_id, line in enumerate(batch, first_id)]
        source = write_tables(tmp_path, stage_uploads=uploads)
        result_df = stage_upload_ingest(spark, source, output=folder.path)
    assert sorted_rows(result_df, "line_id") == [(0,), (1,), (12,)]
    quarantine_df = AppendOnlyTable(folder / "quarantine").read()
    quarantined_rows = sorted_rows(
        quarantine_df, "file_name", "line_no", "line_text", "verdict"
    )
    assert quarantined_rows == [("a.csv", 3, "A,S", "malformed")]
