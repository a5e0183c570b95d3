import csv
from pathlib import Path

from coldtally.operators.grouping import create_literal_df
from coldtally.sinks.csv import BYTE_ORDER_MARK, read_csv, write_csv
from tests.support.results import sort_rows, sorted_rows

EDGE_CASE_VALUES = [
    "a\rb",
    "a\r\nb",
    "\n",
    "#x",
    " a ",
    "\t",
    '"',
    '""',
    'a\\"',
    "\\",
    ";",
    "nan",
    "\0",
]
EDGE_CASE_VALUES += [
    'a\0"b',
    "Ânfora 🧊",
    BYTE_ORDER_MARK + "x",
    "Pedido",
    "x" * 100_000,
    "",
    None,
]


def test_edge_case_values_round_trip_with_spark_and_stdlib_readers(spark, folder):
    df = create_literal_df(
        spark,
        [(value, value) for value in EDGE_CASE_VALUES],
        "Pedido string, `a b` string",
    )
    write_csv(df.repartition(3), folder)
    expected = sort_rows((value or "", value or "") for value in EDGE_CASE_VALUES)
    assert sorted_rows(read_csv(folder, ["a", "b"])) == expected

    parsed_rows = []
    for path in Path(folder).glob("*.csv"):
        assert path.read_bytes().startswith(b"\xef\xbb\xbfPedido;a b\n")
        with path.open(encoding="utf-8-sig", newline="") as file:
            parsed_rows += list(csv.reader(file, delimiter=";"))[1:]
    assert sort_rows(parsed_rows) == expected


def test_empty_table_writes_header(spark, folder):
    write_csv(create_literal_df(spark, [], "a string, b string"), folder)
    assert [path.read_bytes() for path in Path(folder).glob("*.csv")] == [
        b"\xef\xbb\xbfa;b\n"
    ]
