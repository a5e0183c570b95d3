"""Column expressions shared across operators. All run in the JVM."""

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII whitespace characters, the default word separators.
SPACES = " \t\n\v\f\r"

#: Regex character classes for ASCII whitespace and its complement.
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def text_digest(text: Column) -> Column:
    """Return the text's SHA-256 truncated to 128 bits: a small, collision-resistant shuffle key."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def running_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an array.

    Uses a Hillis-Steele scan, doubling the stride on each pass. Appending to an array in a fold
    would copy it for each element, which is quadratic.
    """
    passes = F.sequence(F.lit(0), F.floor(F.log2(F.greatest(F.size(values), F.lit(1)))))

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(acc, lambda x, i: x + F.zeroifnull(F.get(acc, i - stride)))

    return F.aggregate(passes, values, scan_step)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span of the text with ``replacement``. Spans must be sorted and not overlap.

    A span is a struct of zero-based code point offsets ``start`` and ``end`` (exclusive).
    """

    def previous_end(i: Column) -> Column:
        return F.zeroifnull(F.get(spans, i - 1)["end"])

    segments = F.transform(
        spans,
        lambda s, i: F.substr(text, previous_end(i) + 1, s.start - previous_end(i)),
    )
    suffix = F.substr(text, previous_end(F.size(spans)) + 1)
    return F.array_join(F.array_append(segments, suffix), replacement)


def quoted_col(col_name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`{}`".format(col_name.replace("`", "``")))


def with_struct_fields(
    df: DataFrame, struct: Column, output_cols: Sequence[str]
) -> DataFrame:
    """Expand the struct's fields into ``output_cols``, replacing columns with the same names.

    The struct is evaluated once per row, regardless of how often its fields are used downstream.
    """
    passthrough_cols = [
        quoted_col(name) for name in df.columns if name.lower() not in output_cols
    ]
    return df.select(*passthrough_cols, F.inline(F.array(struct)).alias(*output_cols))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name
