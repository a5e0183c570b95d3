"""Trimming, key normalization and default values for string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coldtally.vocabulary import NO_CATEGORY, OTHER_EQUIPMENT, SYOS

# Characters with the Unicode White_Space property. Spark's default trim removes only spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches leading and trailing Unicode whitespace.
_PADDING = r"(?U)\A\s++|(?<!\s)\s++\z"


def column(value: Column | str) -> Column:
    """Coerce a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def prevent_inlining(value: Column) -> Column:
    """Prevent the optimizer from inlining a costly expression into every filter that uses it."""
    return F.explode(F.array(value))


def _trim_if_needed(col_name: str, sql_template: str) -> Column:
    """Trim a string unless it starts and ends with visible ASCII, which is the common case.

    The check is much cheaper than the regex, which would otherwise run on every key of every row.
    """
    quoted_name = f"`{col_name}`"
    ends = quoted_name, f"substr({quoted_name}, -1, 1)"
    is_trimmed = " AND ".join(f"{end} >= '!' AND {end} <= '~'" for end in ends)
    trim_sql = f"regexp_replace({quoted_name}, r'{_PADDING}', '')"
    return F.expr(f"if({is_trimmed}, {quoted_name}, {sql_template.format(trim_sql)})")


def trim_whitespace(col_name: str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return _trim_if_needed(col_name, "{}")


def normalize_key(col_name: str) -> Column:
    """Trim a join key, converting blank keys to null so that they never match."""
    return _trim_if_needed(col_name, "nullif({}, '')")


def is_blank(col_name: str) -> Column:
    """Return true for null, empty or whitespace-only strings."""
    return normalize_key(col_name).isNull()


def or_empty(value: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(value, F.lit(""))


def default_if_empty(value: Column | str, default: Column) -> Column:
    """Replace null or empty strings with ``default``. Whitespace-only strings are preserved."""
    return F.coalesce(F.nullif(value, F.lit("")), default)


def has_pair() -> Column:
    """Return true if both the order key and the logger key are non-null."""
    return F.isnotnull("order_key") & F.isnotnull("logger_key")


def pair_key() -> Column:
    """Concatenate the order and logger keys for display; null if either is null."""
    return F.concat("order_key", F.lit("+"), "logger_key")


def logger_prefix(serial: Column | str) -> Column:
    """Return the serial's uppercased two-character prefix, which usually identifies the maker."""
    return F.upper(F.substring(or_empty(serial), 1, 2))


def normalize_serial(serial: Column | str) -> Column:
    """Uppercase a serial and keep only ASCII letters and digits, to compare manual entries."""
    return F.regexp_replace(F.upper(serial), "[^A-Z0-9]+", "")


def site_file_stem() -> Column:
    """Return the site's file name without an extension."""
    return F.concat(F.lit("site_"), "site_id")


def extract_site_from_path(path: Column | str) -> Column:
    """Extract the site ID from the last ``site_<id>`` in a path; null if there is none."""
    return F.regexp_extract(path, r".*site_(-?\d+)", 1).try_cast("bigint")


def chart_label(value: Column | str) -> Column:
    """Return the value as a chart label, using ``NO_CATEGORY`` if it is null or empty."""
    return default_if_empty(value, F.lit(NO_CATEGORY))


def chart_equipment(equipment: Column | str) -> Column:
    """Map unrecognized equipment to Syos for charts. Filters and reports keep them separate."""
    equipment = column(equipment)
    return F.when(equipment == OTHER_EQUIPMENT, SYOS).otherwise(equipment)


def alphabetical_sort_keys(label: Column | str) -> list[Column]:
    """Return sort keys for Unicode collation order: base letters, then accents, then case."""
    return [F.collate(label, "UNICODE"), column(label)]
