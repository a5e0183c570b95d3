from io import BytesIO
from pathlib import Path
from zipfile import ZipFile

import pytest
from pyspark.sql import functions as F

from coldtally.operators.grouping import create_literal_df
from coldtally.sinks import zip_blocks
from coldtally.sinks.spreadsheet_xml import MAX_CELL_LENGTH
from coldtally.sinks.workbook import (
    BLOCK_ROWS,
    NamedTable,
    measure_sheets,
    write_workbooks,
)
from tests.support.results import open_workbook, sorted_rows

HEADERS = {"text": "A & B", "number": "Qtd"}
HEADER = list(HEADERS.values())


def table(spark, name, values, book="book", optional=False) -> NamedTable:
    rows = [(book, line, *value) for line, value in enumerate(values, 1)][::-1]
    schema = "book string, line bigint, text string, number bigint"
    return NamedTable(name, create_literal_df(spark, rows, schema), HEADERS, optional)


def test_edge_case_strings_round_trip_as_text(spark, folder):
    texts = [
        "007",
        "=1+1",
        " <a>&amp; ",
        "a\r\nb\t",
        "\x00\x1f",
        "_x0041_",
        "🧊",
        "]]>",
        "",
    ]
    texts.append("<v>9</v></row>")
    values = [(text, -5) for text in texts] + [(None, None)]
    sheets = write_workbooks([table(spark, "Só", values)], folder, "book")
    expected = [[text, -5] for text in texts] + [["", ""]]
    assert open_workbook(Path(folder, "book.xlsx")) == {"Só": [HEADER, *expected]}
    assert sorted_rows(measure_sheets(sheets, folder)) == [
        ("book.xlsx", 1, 0, "Só", 11, -50)
    ]


def test_text_over_cell_limit_is_split_across_cells(spark, folder):
    over_limit = "🧊&" * 30_000
    at_limit = "é" * MAX_CELL_LENGTH
    write_workbooks(
        [table(spark, "Long", [(over_limit, 1), (at_limit, 2)])], folder, "book"
    )
    _, (prefix, number, *overflow), unsplit_row = open_workbook(
        Path(folder, "book.xlsx")
    )["Long"]
    assert (prefix + "".join(overflow), number, unsplit_row) == (
        over_limit,
        1,
        [at_limit, 2],
    )
    assert all(
        len(cell.encode("utf-16-le")) <= 2 * MAX_CELL_LENGTH
        for cell in (prefix, *overflow)
    )


def test_splits_long_tables_across_sheets_and_omits_only_empty_optional_tables(
    scattered, folder
):
    values = [[f"row {n}", n] for n in range(5)]
    tables = [
        table(scattered, "Empty", []),
        table(scattered, "A name of the greatest length..", values),
        table(scattered, "Optional", values[:1], "other", optional=True),
        table(scattered, "Last", []),
    ]
    write_workbooks(tables, folder, F.col("book"), in_volumes=False, sheet_rows=2)
    assert list(open_workbook(Path(folder, "book.xlsx")).items()) == [
        ("Empty", [HEADER]),
        ("A name of the greatest length..", [HEADER, *values[:2]]),
        ("A name of the greatest leng (2)", [HEADER, *values[2:4]]),
        ("A name of the greatest leng (3)", [HEADER, values[4]]),
        ("Last", [HEADER]),
    ]
    assert open_workbook(Path(folder, "other.xlsx"))["Optional"] == [HEADER, values[0]]


def test_multi_block_sheet_is_one_valid_zip_entry(scattered, folder):
    values = [[f"row {n}", n] for n in range(3 * BLOCK_ROWS)]
    sheets = write_workbooks([table(scattered, "T", values)], folder, "book")
    sheet_stats = sorted_rows(measure_sheets(sheets, folder), "row_count", "total")
    assert sheet_stats == [(len(values), sum(range(len(values))))]
    assert open_workbook(Path(folder, "book.xlsx")) == {"T": [HEADER, *values]}


@pytest.mark.parametrize("wide_from", [zip_blocks.WIDE_FROM, 30])
def test_blocks_form_valid_zip_and_zip64_archives(monkeypatch, wide_from):
    monkeypatch.setattr(zip_blocks, "WIDE_FROM", wide_from)
    entries = {"a": [b"short"], "b/c": [b"one" * 999, b"", bytes(range(256))]}
    stream = BytesIO()
    writer = zip_blocks.ZipWriter(stream)
    for name, blocks in entries.items():
        writer.add(name, *zip(*map(zip_blocks.deflate, blocks)))
    writer.finish()
    with ZipFile(stream) as archive:
        assert [archive.read(name) for name in entries] == list(
            map(b"".join, entries.values())
        )


def test_splits_output_across_workbooks_at_row_limit(spark, folder):
    values = [[f"row {n}", n] for n in range(5)]
    write_workbooks([table(spark, "T", values)], folder, "r", sheet_rows=2)
    assert folder.names() == ["r.xlsx", "r_2.xlsx", "r_3.xlsx"]
    workbooks = [open_workbook(Path(folder, name)) for name in folder.names()]
    assert workbooks == [{"T": [HEADER, *values[n : n + 2]]} for n in (0, 2, 4)]


def test_empty_tables_write_header_only_workbook(spark, folder):
    write_workbooks([table(spark, "A", []), table(spark, "B", [])], folder, "none")
    assert open_workbook(Path(folder, "none.xlsx")) == {"A": [HEADER], "B": [HEADER]}
