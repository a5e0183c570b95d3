"""Tests for upload line parsing. All malformed lines are synthetic."""

from coldtally.operators.grouping import create_literal_df
from coldtally.sources.uploads import parse_lines
from tests.support.tables import parse_time


def parse(spark, *lines):
    numbered_lines = list(enumerate(["header", *lines], 1))
    lines_df = create_literal_df(spark, numbered_lines, "line_no int, line_text string")
    return parse_lines(lines_df).drop("line_no", "line_text").collect()


def test_fields_are_unquoted_trimmed_and_cast(spark):
    [row] = parse(
        spark, ' A\t;"S;1";;" ";"Tubo 14"" \\";"""";2026-5-1;03/05/2026 09:30'
    )
    timestamps = parse_time("05-01"), parse_time("05-03 09:30")
    assert tuple(row) == (
        "accepted",
        "A",
        "S;1",
        None,
        None,
        'Tubo 14" \\',
        '"',
        *timestamps,
        0,
    )


def test_invalid_timestamps_are_counted_without_rejecting_line(spark):
    rows = parse(spark, "A;S;;;;;30/02/2026;soon", "A;S;;;;; ;NaT", " ;S;;;;;soon;")
    assert [(row.verdict, row.bad_times) for row in rows] == [
        ("accepted", 2),
        ("accepted", 1),
        ("no_key", 1),
    ]


def test_malformed_lines_have_null_fields(spark):
    malformed = [
        None,
        "",
        "A;S;;;;;",
        "A;S;;;;;;;",
        'A;S"1;;;;;;',
        '"A" ;S;;;;;;',
        '"A;S;;;;;;',
    ]
    assert {tuple(row) for row in parse(spark, *malformed)} == {
        ("malformed", *[None] * 9)
    }


def test_long_field_is_not_truncated(spark):
    [row] = parse(spark, 'A;S;;;"' + 'x"";' * 100_000 + '";;;')
    assert row.packaging == 'x";' * 100_000
