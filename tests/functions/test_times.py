from datetime import UTC, date, datetime, timedelta

import pytest

from coldtally.functions import times
from tests.support.results import evaluate

# Falls in a DST gap in São Paulo, the session time zone of the ``scattered`` fixture.
DST_GAP_TIME = datetime(2018, 11, 4, 0, 30, 59, 500_000)


@pytest.mark.parametrize(
    ("formatter", "expected"),
    [
        (times.iso_date, "2018-11-04"),
        (times.month_label, "2018-11"),
        (times.day_first_date, "04/11/2018"),
        (times.day_first_time, "04/11/2018 00:30"),
    ],
)
def test_formatters_ignore_session_time_zone_and_render_null_as_empty(
    scattered, formatter, expected
):
    formatted = evaluate(
        scattered, formatter("value"), [DST_GAP_TIME, None], "timestamp_ntz"
    )
    assert formatted == [expected, ""]


def test_hours_between_uses_wall_clock_time(scattered):
    hours = times.hours_between(times.timestamp_ntz_literal(date(2018, 11, 3)), "value")
    ends = [datetime(2018, 11, 5), datetime(2018, 11, 2, 23, 59, 58, 200_000), None]
    assert evaluate(scattered, hours, ends, "timestamp_ntz") == [48, -1.8 / 3600, None]


def test_only_a_leading_iso_date_is_reformatted(spark):
    expected = {
        "2026-05-03": "03/05/2026",
        "2026-5-3": "03/05/2026",
        "2026-05-03T10:00:00": "03/05/2026",
        None: "",
    }
    unchanged = [
        "2026-5-3 10:00",
        "2026-02-30",
        " 2026-05-03",
        "03/05/2026",
        "sem-data",
        "2026-05",
        "",
    ]
    formatted = evaluate(
        spark, times.reformat_iso_date("value"), [*expected, *unchanged]
    )
    assert formatted == [*expected.values(), *unchanged]


def test_times_are_parsed_strictly(scattered):
    valid = {
        "2026-5-3": datetime(2026, 5, 3),
        "2026-05-03T09:05": datetime(2026, 5, 3, 9, 5),
        "29/02/2024 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "04/11/2018T00:30": datetime(2018, 11, 4, 0, 30),
    }
    invalid = [
        "29/02/2026",
        "3/5/2026",
        "2026-05-03 24:00",
        "2026-05-03 9:05",
        "2026-13-01",
    ]
    invalid += [
        "2026-05-03 09:05:60",
        "2026-05-03 09:05:01.5",
        "2026-05-03T09:05Z",
        "0000-01-01",
    ]
    invalid += ["2026-05-03\n", "2026", "01/01/20261", "NaT", "now", "", None]
    parsed = evaluate(scattered, times.parse_time("value"), [*valid, *invalid])
    assert parsed == [*valid.values()] + [None] * len(invalid)


@pytest.mark.parametrize(
    "start", [date(1969, 12, 20) + timedelta(days) for days in range(7)]
)
def test_weekdays_between_matches_brute_force_count(spark, start):
    ends = [start + timedelta(days) for days in range(30)]
    expected = [
        sum(start < day <= end and day.weekday() < 5 for day in ends) for end in ends
    ]
    weekdays = times.weekdays_between(times.timestamp_ntz_literal(start), "value")
    assert evaluate(spark, weekdays, ends, "date") == expected


def test_weeks_start_on_monday(spark):
    weeks = evaluate(
        spark, times.week_start("value"), [date(2026, 5, 3), date(2026, 5, 4)], "date"
    )
    assert weeks == [date(2026, 4, 27), date(2026, 5, 4)]


def test_format_run_time_uses_local_time():
    assert (
        times.format_run_time(datetime(2026, 7, 1, 2, 30, tzinfo=UTC))
        == "30/06/2026 23:30"
    )
    assert times.format_run_time(datetime(2026, 7, 1, 2, 30)) == "01/07/2026 02:30"
