import sys

from pyspark.sql import functions as F

from coldtally.functions import text
from tests.support.results import evaluate


def test_whitespace_matches_unicode_definition():
    ascii_separators = set("\x1c\x1d\x1e\x1f")
    spaces = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    assert set(text.WHITE_SPACE) == spaces - ascii_separators


def test_trim_whitespace_matches_python_strip(spark):
    edges = ["", "a", "~", "!", "é", "🧊", "\x00", "\x7f", "'", "\\", *text.WHITE_SPACE]
    values = [
        left + middle + right
        for left in edges
        for middle in ("", "x y")
        for right in edges
    ]
    expected = [value.strip(text.WHITE_SPACE) for value in values]
    assert evaluate(spark, text.trim_whitespace("value"), values) == expected


def test_blank_key_normalizes_to_null(spark):
    values = [None, "", " \t\xa0", " P1\n", "p1"]
    assert evaluate(spark, text.normalize_key("value"), values) == [
        None,
        None,
        None,
        "P1",
        "p1",
    ]
    assert evaluate(spark, text.is_blank("value"), values) == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_chart_label_fills_empty_values_and_preserves_whitespace(spark):
    labels = evaluate(spark, text.chart_label("value"), [None, "", " ", "SP"])
    assert labels == ["Sem categoria", "Sem categoria", " ", "SP"]


def test_chart_equipment_maps_other_to_syos(spark):
    labels = evaluate(
        spark, text.chart_equipment("value"), ["Outros", "outros", "Ares", None]
    )
    assert labels == ["Syos", "outros", "Ares", None]


def test_logger_prefix_is_uppercased_and_not_trimmed(spark):
    prefixes = evaluate(spark, text.logger_prefix("value"), ["xk1", " zt", "é", None])
    assert prefixes == ["XK", " Z", "É", ""]


def test_normalize_serial_keeps_only_ascii_alphanumerics(spark):
    assert evaluate(spark, text.normalize_serial("value"), ["sy-00 1", "é--"]) == [
        "SY001",
        "",
    ]


def test_pair_key_requires_both_columns(spark):
    df = spark.sql(
        "FROM VALUES ('A', 'S1'), ('A', NULL) AS t(order_key, logger_key) SELECT *"
    )
    assert [row[0] for row in df.select(text.pair_key()).collect()] == ["A+S1", None]


def test_alphabetical_sort_orders_by_letter_then_accent_then_case(spark):
    expected = [" z", "a 10", "a 9", "ar", "Ar", "ár", "Ás", "b"]
    df = spark.range(1).select(F.explode(F.lit(sorted(expected))).alias("label"))
    assert [
        row.label for row in df.orderBy(*text.alphabetical_sort_keys("label")).collect()
    ] == expected
