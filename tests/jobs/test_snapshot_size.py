"""Tests for how much data a snapshot refresh shuffles and stores."""

import gzip
import json
import re
from pathlib import Path
from coldtally.plans.dashboard.snapshot import dashboard_refresh
from tests.support.plans import capture_plans
from tests.support.tables import shipment, write_tables


def test_snapshot_is_stored_as_compressed_json(spark, tmp_path, folder):
    stage = [shipment("A", f"AR{n}", packaging="Ânfora") for n in range(2_000)]
    dashboard_refresh(
        spark, write_tables(tmp_path, shipment_stage=stage), output=folder.path
    )
    compressed = b"".join(
        path.read_bytes() for path in Path(folder).glob("snapshots/*/stage/part-*")
    )
    text = gzip.decompress(compressed).decode()
    assert (
        text.count('"embalagem":"Ânfora"') == 2_000 and len(compressed) < len(text) / 10
    )
    assert len({json.loads(line)["logger"] for line in text.splitlines()}) == 2_000


def test_full_width_stage_rows_are_scanned_once(scattered, tmp_path):
    source = write_tables(
        tmp_path, shipment_stage=[shipment("A", f"AR{n}") for n in range(300)]
    )
    plans = "".join(
        capture_plans(scattered, lambda: dashboard_refresh(scattered, source))
    )
    scans = re.findall(r"FileScan parquet \[(.*?)]", plans)
    assert sum("packaging" in scan and "_is_staged" not in scan for scan in scans) == 1
