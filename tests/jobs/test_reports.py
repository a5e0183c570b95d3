"""Tests for the output files of the report jobs."""

import csv
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from coldtally.plans.reports.builder import Report
from coldtally.plans.reports.listing import pending_listing
from coldtally.plans.reports.pending import all_reports_run, pending_report
from coldtally.plans.reports.titles import LISTING_HEADERS
from coldtally.plans.reports.workbooks import site_workbooks
from tests.support.results import assert_matches_sql, open_workbook, sorted_rows
from tests.support.stops import stopping
from tests.support.tables import parse_time, page, registry, shipment, write_tables

STAGE = [
    shipment("A", "SY1", "05-01 08:00", "05-03 09:30", state="SP"),
    shipment("A", "SY2", "06-01", "06-03", state="SP"),
    shipment("B", "SY3", None, None, state="RJ"),
    shipment("B ", "SY4", "05-02", "05-04", state="RJ"),
    shipment("B", "SY0", "05-02", "05-04", state="RJ"),
    shipment("C", "xk1", site_id=2),
]
SUMMARIES = [
    "Resumo por UF",
    "Resumo por modal",
    "Resumo por mes entrega",
    "Resumo tipo termico",
]
SPLITS = ["Entrega antes 27-05-2026", "Entrega apos 27-05-2026", "Resumo corte entrega"]
SPLITS += ["Resumo pedidos antes", "Resumo pedidos apos"]
UNSPLIT_SHEETS = ["Analitico completo", "Resumo por pedido"]


def read_csv_lines(directory: Path) -> list[list[str]]:
    """Read all CSV files in filename order, keeping only the first file's header."""
    lines = []
    for path in sorted(directory.glob("*.csv")):
        with path.open(encoding="utf-8-sig", newline="") as file:
            lines += list(csv.reader(file, delimiter=";"))[bool(lines) :]
    return lines


@pytest.fixture(scope="module")
def reports(scattered, tmp_path_factory) -> Path:
    """Return the reports directory of an interrupted run resumed after its sources changed."""
    tables_dir = tmp_path_factory.mktemp("tables")
    output_dir = tmp_path_factory.mktemp("output")
    source = write_tables(
        tables_dir, shipment_stage=STAGE, **registry(("A", "AR9", None))
    )
    with stopping(Report, "write", lambda report, *_: report.with_prefix):
        all_reports_run(scattered, source, output=str(output_dir))
    assert not (output_dir / "reports").exists()
    completed_files = {
        path.name for path in (output_dir / "_unfinished/syos").rglob("*")
    }

    all_reports_run(scattered, write_tables(tables_dir), output=str(output_dir))
    assert {
        path.name for path in (output_dir / "reports/syos").rglob("*")
    } == completed_files
    return output_dir / "reports"


def read_report_workbook(report_dir: Path) -> dict[str, list[list]]:
    [path] = (report_dir / "workbook").iterdir()
    return open_workbook(path)


@pytest.mark.parametrize(
    ("report", "names"),
    [
        ("syos", [*SPLITS, *UNSPLIT_SHEETS, *SUMMARIES, "Sem data entrega"]),
        ("outros", [*SPLITS, *UNSPLIT_SHEETS, "Resumo por prefixo", *SUMMARIES]),
        ("unregistered", [*UNSPLIT_SHEETS, *SUMMARIES]),
    ],
)
def test_tables_sheets_and_manifest_are_consistent(reports, report, names):
    sheets = read_report_workbook(reports / report)
    manifest = pq.read_table(reports / report / "manifest").to_pylist()
    assert list(sheets) == [entry["table_name"] for entry in manifest] == names
    for entry in manifest:
        table = pq.read_table(reports / report / entry["folder"])
        rows = [table.column_names, *(list(row.values()) for row in table.to_pylist())]
        assert (rows, table.num_rows) == (
            sheets[entry["table_name"]],
            entry["row_count"],
        )


def test_detail_sheet_is_sorted_and_has_expected_headers(reports):
    sheets = read_report_workbook(reports / "syos")
    header, *rows = sheets["Analitico completo"]
    assert [row[1] for row in rows] == ["SY2", "SY0", "SY4", "SY1", "SY3"]
    assert list(zip(header, rows[3], strict=True)) == [
        ("Pedido", "A"),
        ("Logger", "SY1"),
        ("UF", "SP"),
        ("Modal", ""),
        ("Embalagem", ""),
        ("Faixa termica", ""),
        ("Tipo termico", ""),
        ("Equipamento", "Syos"),
        ("Status stage", "pendente"),
        ("Data coleta", "01/05/2026 08:00"),
        ("Data entrega", "03/05/2026 09:30"),
        ("Data coleta (so data)", "01/05/2026"),
        ("Data entrega (so data)", "03/05/2026"),
        ("Mes coleta", "2026-05"),
        ("Mes entrega", "2026-05"),
        ("Qtd Syos pendentes no pedido", 2),
    ]
    assert sheets["Resumo por UF"] == [
        ["UF", "Pedidos", "Loggers"],
        ["RJ", 2, 3],
        ["SP", 1, 2],
    ]
    assert [row[0] for row in sheets["Resumo por mes entrega"][1:]] == [
        "2026-06",
        "2026-05",
        "",
    ]


def test_csv_files_match_detail_sheets(reports):
    sheets = read_report_workbook(reports / "syos")
    sheet_names = {
        "analitico": UNSPLIT_SHEETS[0],
        "antes_27-05-2026": SPLITS[0],
        "apos_27-05-2026": SPLITS[1],
    }
    for suffix, sheet_name in sheet_names.items():
        expected = [list(map(str, row)) for row in sheets[sheet_name]]
        assert read_csv_lines(reports / f"syos/csv/syos_pendentes_{suffix}") == expected


def test_resumed_report_uses_original_snapshot_and_empty_tables_keep_schema(reports):
    sheets = read_report_workbook(reports / "outros")
    assert sheets["Resumo por prefixo"][1:] == [["XK", 1, 1]]
    [header] = sheets["Entrega apos 27-05-2026"]
    assert (header[2], header[-1]) == (
        "Prefixo logger",
        "Qtd Outros pendentes no pedido",
    )


def test_unregistered_orders_are_counted_by_trimmed_code_but_listed_by_raw_code(
    reports,
):
    sheets = read_report_workbook(reports / "unregistered")
    assert [row[0] for row in sheets["Resumo por pedido"][1:]] == ["B", "B "]
    assert [row[-3:] for row in sheets["Analitico completo"][:2]] == [
        [
            "Chave pedido+logger",
            "Pedido zerado na orders",
            "Qtd loggers Syos pendentes no pedido",
        ],
        ["B+SY0", "Sim", 2],
    ]
    assert sorted_rows(
        pq.read_table(reports / "unregistered/totals"), "orders", "loggers"
    ) == [(1, 3)]


def test_rerun_overwrites_entire_report(spark, tmp_path, folder):
    source = write_tables(
        tmp_path, shipment_stage=[shipment("A", "AR1", delivered=None)]
    )
    pending_report(spark, source, equipment="Ares", output=folder.path)
    source = write_tables(tmp_path, shipment_stage=[shipment("A", "AR1")])
    pending_report(
        spark, source, equipment="Ares", cutoff=date(2026, 1, 2), output=folder.path
    )
    table_names = (folder / "ares_pendentes/tables").names()
    assert (len(table_names), table_names[0]) == (11, "01_entrega_antes_02_01_2026")


def test_small_tables_are_written_entirely_to_first_workbook(
    scattered, tmp_path, folder, monkeypatch
):
    monkeypatch.setattr("coldtally.sinks.report.SHEET_ROWS", 10)
    monkeypatch.setattr("coldtally.sinks.report.FEWEST_LINES", 7)
    days = [None if n % 12 == 11 else "05-03" for n in range(25)]
    stage = [shipment("A", f"SY{n:02d}", delivered=day) for n, day in enumerate(days)]
    source = write_tables(tmp_path, shipment_stage=stage)
    pending_report(scattered, source, part_length=60, output=folder.path)

    report_dir = Path(folder, "syos_pendentes")
    filenames = [f"syos_pendentes{suffix}.xlsx" for suffix in ("", "_2", "_3")]
    manifest = dict(
        sorted_rows(pq.read_table(report_dir / "manifest"), "table_name", "workbooks")
    )
    assert (manifest[UNSPLIT_SHEETS[0]], manifest["Sem data entrega"]) == (
        filenames,
        filenames[:1],
    )
    workbooks = [open_workbook(report_dir / "workbook" / name) for name in filenames]
    assert [row[1] for row in workbooks[0]["Sem data entrega"][1:]] == ["SY11", "SY23"]
    loggers = [
        row[1] for workbook in workbooks for row in workbook[UNSPLIT_SHEETS[0]][1:]
    ]
    assert loggers == [row["logger"] for row in stage]
    assert [row[-1] for row in workbooks[0][UNSPLIT_SHEETS[1]]] == ["Parte", 1, 2, 3]


def test_listing_falls_back_only_when_latest_page_is_missing_or_malformed(
    spark, tmp_path, folder
):
    matching_fields = '"status":"pendente","equipamento":"Sensor web"'
    record = f'{{"pedido":"H",{matching_fields},"data_coleta":"2025-9-1"}}'
    page_with_record = page(f'{{"generatedAt":"then","stage":[{record}]}}', ending="")
    pages = [
        (1, 1, parse_time("01-01"), page_with_record),
        (2, 2, parse_time("01-01"), page("{}")),
        (3, 3, parse_time("01-01"), page_with_record),
        (4, 3, parse_time("01-01"), page_with_record[:-1]),
    ]
    stage = [shipment("L", "SW1", site_id=site) for site in (1, 2, 3, 4)]
    stage.append(shipment("L", "SY1", site_id=5))
    source = write_tables(tmp_path, shipment_stage=stage, dashboard_pages=pages)
    pending_listing(
        spark, source, run_time=parse_time("08-09 10:11"), output=folder.path
    )

    listing_dir = Path(folder, "listing")
    db_metadata = ("banco", "09/08/2026 10:11 (banco)")
    assert sorted_rows(pq.read_table(listing_dir / "sites")) == [
        (1, "html", "then", 1),
        (2, "html", "", 0),
        (3, *db_metadata, 1),
        (4, *db_metadata, 1),
        (5, *db_metadata, 0),
    ]
    assert open_workbook(listing_dir / "workbooks/site_1.xlsx")[
        "Sensor web pendentes"
    ] == [
        ["Pedido", "Logger", "Data coleta", "Data entrega", "UF"],
        ["H", "", "01/09/2025", "", ""],
    ]
    for site in (2, 5):
        [sheet] = open_workbook(listing_dir / f"workbooks/site_{site}.xlsx").items()
        assert sheet == ("Sensor web pendentes", [list(LISTING_HEADERS.values())])
    assert [line[0] for line in read_csv_lines(listing_dir / "csv")] == [
        "Unidade",
        "1",
        "3",
        "4",
    ]


@pytest.mark.parametrize(
    ("date_order", "first"), [("text", "SW1"), ("calendar", "SW2")]
)
def test_listing_sorts_dates_lexicographically_or_chronologically(
    spark, tmp_path, date_order, first
):
    stage = [shipment("E", "SW1", "05-31"), shipment("E", "SW2", "06-01")]
    source = write_tables(tmp_path, shipment_stage=stage)
    listing_df = pending_listing(spark, source, date_order=date_order)
    assert sorted_rows(listing_df.filter("position = 1"), "logger") == [(first,)]


def test_site_workbooks_split_long_sheets_and_keep_one_file_per_site(
    spark, tmp_path, folder
):
    source = write_tables(
        tmp_path, shipment_stage=[*STAGE, shipment("D", "SY9", site_id=3)]
    )
    site_workbooks(spark, source, output=folder.path)
    source = write_tables(tmp_path, shipment_stage=STAGE)
    assert_matches_sql(site_workbooks, spark, source, sheet_rows=3, output=folder.path)
    assert (folder / "workbooks").names() == ["site_1.xlsx", "site_2.xlsx"]
    sheets = open_workbook(Path(folder, "workbooks/site_1.xlsx"))
    assert [row[1] for row in sheets["Analitico completo"]] == [
        "Logger",
        "SY2",
        "SY0",
        "SY4",
    ]
    assert [row[1] for row in sheets["Analitico completo (2)"]] == [
        "Logger",
        "SY1",
        "SY3",
    ]
    assert list(open_workbook(Path(folder, "workbooks/site_2.xlsx"))) == [
        *UNSPLIT_SHEETS,
        "Resumo por UF",
    ]
