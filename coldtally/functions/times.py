"""Formatting, parsing and arithmetic for wall-clock timestamps.

Shipment timestamps have no time zone. These helpers never convert the time of day through the
session time zone, which would shift timestamps that fall in a daylight-saving gap.
"""

from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from coldtally import defaults
from coldtally.functions.text import column, or_empty

_ISO_DATE = r"(?!0000)\d{4}-\d{1,2}-\d{1,2}"
_DAY_FIRST_DATE = r"\A(\d{2})/(\d{2})/(\d{4})"
_TIME_OF_DAY = r"[ T]\d{2}:[0-5]\d(?::[0-5]\d)?"


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, treating a date as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def _format_date(time: Column | str, pattern: str) -> Column:
    return F.date_format(F.to_date(time), pattern)


def iso_date(time: Column | str) -> Column:
    """Format as ``yyyy-MM-dd``; null becomes the empty string."""
    return or_empty(F.to_date(time).cast("string"))


def month_label(time: Column | str) -> Column:
    """Format as ``yyyy-MM``; null becomes the empty string."""
    return or_empty(_format_date(time, "yyyy-MM"))


def day_first_date(time: Column | str) -> Column:
    """Format as ``dd/MM/yyyy``; null becomes the empty string."""
    return or_empty(_format_date(time, "dd/MM/yyyy"))


def day_first_time(time: Column | str) -> Column:
    """Format as ``dd/MM/yyyy HH:mm``; null becomes the empty string."""
    time_of_day = F.substring(
        F.substring_index(column(time).cast("string"), " ", -1), 1, 5
    )
    return F.concat_ws(" ", _format_date(time, "dd/MM/yyyy"), time_of_day)


def parse_leading_iso_date(text: Column | str) -> Column:
    """Parse the first ten characters (or all, if fewer) as an ISO date; null if invalid."""
    prefix = F.substring(text, 1, 10)
    return F.when(prefix.rlike(rf"\A{_ISO_DATE}\z"), prefix.try_cast("date"))


def reformat_iso_date(text: Column | str) -> Column:
    """Return a leading ISO date as ``dd/MM/yyyy``, or else the original text (empty if null)."""
    return F.coalesce(
        _format_date(parse_leading_iso_date(text), "dd/MM/yyyy"), text, F.lit("")
    )


def parse_time(text: Column | str) -> Column:
    """Parse an ISO or day-first date with an optional time of day; null if invalid."""
    iso = F.regexp_replace(text, _DAY_FIRST_DATE, "$3-$2-$1")
    well_formed = F.regexp_extract(iso, rf"\A{_ISO_DATE}(?:{_TIME_OF_DAY})?\z", 0)
    return well_formed.try_cast("timestamp_ntz")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.datediff(F.to_date(end), F.to_date(start))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the hours from ``start`` to ``end`` with microsecond precision."""
    return (column(end) - column(start)).cast("decimal(18,6)").cast("double") / 3600


def weekdays_between(start: Column | str, end: Column | str) -> Column:
    """Count weekdays (Mon-Fri) in ``(start, end]``; zero or negative unless ``end`` is later."""

    def cumulative_weekdays(time: Column | str) -> Column:
        since_monday = days_between(F.lit(date(1970, 1, 5)), time)
        return F.floor(since_monday / 7) * 5 + F.least(
            F.pmod(since_monday, F.lit(7)), F.lit(4)
        )

    return cumulative_weekdays(end) - cumulative_weekdays(start)


def week_start(time: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(F.to_date(time), "week")


def format_run_time(run_time: datetime, time_zone: str = defaults.TIME_ZONE) -> str:
    """Format the run time for display in ``time_zone``. Naive datetimes are assumed to be local."""
    local_time = (
        run_time.astimezone(ZoneInfo(time_zone)) if run_time.tzinfo else run_time
    )
    return f"{local_time:%d/%m/%Y %H:%M}"
