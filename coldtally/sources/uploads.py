"""Parse the semicolon-delimited shipment files uploaded by sites."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtally.functions.text import WHITE_SPACE
from coldtally.functions.times import parse_time

# The fields of a line, in order.
TEXT_FIELDS = (
    "order_code",
    "logger",
    "state",
    "transport_mode",
    "packaging",
    "thermal_range",
)
TIME_FIELDS = ("collected_at", "delivered_at")
FIELDS = TEXT_FIELDS + TIME_FIELDS

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Spark's CSV
# reader tolerates unescaped quotes, but here they must mark the line as malformed.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^";]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:;{_FIELD_PATTERN}){{{len(FIELDS) - 1}}}\z"


def _clean_field(field: Column) -> Column:
    """Unquote and trim a field, returning null if the result is empty."""
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    unquoted = F.when(field.startswith('"'), unescaped).otherwise(field)
    return F.nullif(F.btrim(unquoted, F.lit(WHITE_SPACE)), F.lit(""))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse data lines into typed fields, a validation ``verdict`` and a ``bad_times`` count.

    An unparseable timestamp becomes null and does not cause the line to be rejected.
    """
    line = F.col("line_text")
    fields = F.col("_fields")
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(";")), F.lit(rf"\G({_FIELD_PATTERN});"), 1
    )
    parsed_df = (
        lines_df.filter(F.col("line_no") != 1)
        .withColumn(
            "_fields",
            F.when(line.rlike(_LINE_PATTERN), F.transform(raw_fields, _clean_field)),
        )
        .withColumns({name: fields[i] for i, name in enumerate(FIELDS)})
        .withColumns({f"_{name}": parse_time(name) for name in TIME_FIELDS})
    )
    validation_status = (
        F.when(fields.isNull(), "malformed")
        .when(F.isnull("order_code") | F.isnull("logger"), "no_key")
        .otherwise("accepted")
    )
    invalid_timestamp_count = sum(
        (F.isnotnull(name) & F.isnull(f"_{name}")).cast("int") for name in TIME_FIELDS
    )
    return parsed_df.select(
        *lines_df.columns,
        validation_status.alias("verdict"),
        *TEXT_FIELDS,
        *(F.col(f"_{name}").alias(name) for name in TIME_FIELDS),
        F.when(fields.isNotNull(), invalid_timestamp_count).alias("bad_times"),
    )
