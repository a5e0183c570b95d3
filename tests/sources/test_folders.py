import os
from datetime import UTC, datetime
from coldtally.plans.transfers.files import stage_upload_ingest
from coldtally.sources.folders import read_page_files, read_upload_files
from coldtally.sources.tables import Tables
from tests.support.results import sorted_rows
from tests.support.tables import page


def test_page_file_modification_time_is_read_as_utc(scattered, tmp_path):
    path = tmp_path / "dashboard.html"
    saved_at = datetime(2018, 2, 18, 2, 30, tzinfo=UTC)
    path.write_text("página\r\n", encoding="utf-8")
    os.utime(path, (saved_at.timestamp(), saved_at.timestamp()))
    pages = sorted_rows(
        read_page_files(scattered, str(tmp_path)), "site_id", "saved_at", "html"
    )
    assert pages == [(0, saved_at.replace(tzinfo=None), "página\r\n")]


def test_upload_files_are_read_as_numbered_lines(spark, tmp_path):
    (tmp_path / "site_3").mkdir()
    # The last line deliberately contains an invalid UTF-8 byte.
    (tmp_path / "site_3/a.csv").write_bytes(b"header\r\nA;S\n\nB;\xe9\n")
    lines_df = read_upload_files(spark, str(tmp_path)).drop("line_id")
    texts = ["header", "A;S", "", "B;\N{REPLACEMENT CHARACTER}"]
    assert sorted_rows(lines_df) == [
        (3, "site_3/a.csv", n, text) for n, text in enumerate(texts, 1)
    ]


def test_ingests_new_lines_when_file_name_is_reused(spark, tmp_path, folder):
    def upload_and_ingest(file_name: str, logger: str) -> list[str]:
        path = tmp_path / "inbox/site_3" / file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(f"header\nA;{logger};;;;;;\n")
        frames = {"stage_uploads": read_upload_files(spark, str(tmp_path / "inbox"))}
        lines_df = stage_upload_ingest(
            spark, Tables(spark, frames=frames), output=folder.path
        )
        return sorted(dict(sorted_rows(lines_df, "line_id", "logger")).values())

    assert (
        upload_and_ingest("a.csv", "S1") == upload_and_ingest("a.csv", "S1") == ["S1"]
    )
    assert upload_and_ingest("a.csv", "S2") == ["S1", "S2"]
    assert upload_and_ingest("june/a.csv", "S2") == ["S1", "S2", "S2"]
