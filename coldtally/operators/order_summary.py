"""Build one summary row per order, listing its loggers, modes, packagings and thermal types."""

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldtally.functions.text import normalize_key, is_blank, or_empty
from coldtally.functions.times import day_first_date, timestamp_ntz_literal
from coldtally.operators.grouping import unpivot_values
from coldtally.operators.joins import lookup_join
from coldtally.operators.windows import SplitWindow, range_partition

#: Date comparison mode. ``text`` compares day-first strings like legacy reports: 31/05 > 01/06.
DateOrder = Literal["calendar", "text"]

#: Maximum combined size of a summary row's lists. Spark cannot hold a row twice this size.
MAX_LINE_BYTES = 2**30

_SEPARATOR = ", "
_VALUE_LIST_SOURCES = {
    "modes": "mode_label",
    "packagings": "packaging",
    "thermal_types": "thermal_type",
}
_LIST_COLUMNS = [*_VALUE_LIST_SOURCES, "loggers"]
_DATE_COLUMNS = ["collected_min", "collected_max", "delivered_min", "delivered_max"]


def summarize_orders(
    rows: DataFrame,
    by: Sequence[str] = (),
    latest: Literal["delivered", "collected"] = "delivered",
    date_order: DateOrder = "calendar",
    part_length: int | None = None,
) -> DataFrame:
    """Summarize materialized, labelled rows per ``by`` group and order code.

    ``position`` ranks orders by their ``latest`` date, newest first. List values are sorted and
    concatenated into chunks across the cluster, so the task that builds an order's row only
    concatenates those chunks. An order too large for one row raises an error with its order code.

    If ``part_length`` is set, each chunk of about that many characters is returned as a separate
    row, with the order's aggregates, its position and a 1-based ``part`` number.
    """
    keys = [*by, "order_code"]
    inputs_df = _select_summary_inputs(rows, by, date_order)
    stats_df = inputs_df.groupBy(*keys).agg(*_summary_aggregates())
    chunks_df = _build_list_chunks(inputs_df, keys, part_length)
    sort_keys = [F.desc_nulls_last(f"{latest}_max"), "order_code"]
    if part_length:
        summary_df = lookup_join(
            chunks_df, SplitWindow(stats_df, by, sort_keys).row_number("position"), keys
        )
    else:
        joined_df = stats_df.join(_concat_list_chunks(chunks_df, keys), keys)
        summary_df = SplitWindow(joined_df, by, sort_keys).row_number("position")

    format_date = or_empty if date_order == "text" else day_first_date
    position_columns = ["position", "part"] if part_length else ["position"]
    return summary_df.withColumns(
        {name: format_date(name) for name in _DATE_COLUMNS}
    ).select(
        *keys,
        "row_count",
        "state",
        *_VALUE_LIST_SOURCES,
        *_DATE_COLUMNS,
        "loggers",
        *position_columns,
    )


def _select_summary_inputs(
    rows: DataFrame, by: Sequence[str], date_order: DateOrder
) -> DataFrame:
    """Select and normalize the columns needed for the order summary."""
    # The minimum struct holds the first non-blank state, in the sort order of the report detail.
    newest_first = timestamp_ntz_literal(date(1970, 1, 1)) - F.col("collected_at")
    sort_keys = [F.isnull("collected_at"), newest_first, F.isnull("logger"), "logger"]
    to_date_key = day_first_date if date_order == "text" else F.to_date
    return rows.select(
        *by,
        or_empty("order_code").alias("order_code"),
        or_empty("logger").alias("loggers"),
        F.when(~is_blank("state"), F.struct(*sort_keys, "state")).alias("state"),
        # Spreadsheet exports write 'nan' for a missing value.
        *(
            F.when(F.lower(source) != "nan", normalize_key(source)).alias(name)
            for name, source in _VALUE_LIST_SOURCES.items()
        ),
        to_date_key("collected_at").alias("collected"),
        F.when(F.isnotnull("delivery_time"), to_date_key("delivery_time")).alias(
            "delivered"
        ),
    )


def _summary_aggregates() -> list[Column]:
    date_bounds = (
        agg_func(column)
        for column in ("collected", "delivered")
        for agg_func in (F.min, F.max)
    )
    return [
        F.count("*").alias("row_count"),
        or_empty(F.min("state")["state"]).alias("state"),
        *(
            bound.alias(name)
            for name, bound in zip(_DATE_COLUMNS, date_bounds, strict=True)
        ),
    ]


def _build_list_chunks(
    inputs_df: DataFrame, keys: list[str], part_length: int | None
) -> DataFrame:
    """Return one row per order and ``part`` with each list's chunk, or null if it has none."""
    unpivoted_df = inputs_df.select(
        *keys,
        unpivot_values({name: name for name in _VALUE_LIST_SOURCES}, "list", "value"),
    )
    loggers_df = inputs_df.select(*keys, F.lit("loggers"), "loggers")
    values_df = unpivoted_df.dropna(subset="value").distinct().union(loggers_df)
    if part_length:
        sized_df = values_df.withColumn("room", F.length("value") + len(_SEPARATOR))
        cumulative_df = SplitWindow(sized_df, [*keys, "list"], ["value"]).running_sums(
            length="room"
        )
        parts_df = cumulative_df.withColumn(
            "part", F.expr(f"(length - room) div {part_length} + 1")
        )
    else:
        parts_df = range_partition(values_df, *keys, "list", "value").withColumnRenamed(
            "_slice", "part"
        )

    def build_chunk(name: str) -> Column:
        values = F.collect_list(F.when(F.col("list") == name, F.col("value")))
        chunk = F.array_join(F.sort_array(values), _SEPARATOR)
        return F.when(F.size(values) > 0, chunk).alias(name)

    return parts_df.groupBy(*keys, "part").agg(*map(build_chunk, _LIST_COLUMNS))


def _concat_list_chunks(chunks_df: DataFrame, keys: list[str]) -> DataFrame:
    def concat_chunks(name: str) -> Column:
        sorted_chunks = F.sort_array(F.collect_list(F.struct("part", name)))[name]
        return F.array_join(sorted_chunks, _SEPARATOR).alias(name)

    # Check the size with a window, which can spill to disk, before collecting chunks in memory.
    total_bytes = F.sum(F.octet_length(F.concat_ws("", *_LIST_COLUMNS))).over(
        Window.partitionBy(*keys)
    )
    error_message = F.format_string(
        "order '%s' is too large for one line; set part_length", keys[-1]
    )
    checked_part = F.when(total_bytes <= MAX_LINE_BYTES, F.col("part")).otherwise(
        F.raise_error(error_message)
    )
    return (
        chunks_df.withColumn("part", checked_part)
        .groupBy(*keys)
        .agg(*map(concat_chunks, _LIST_COLUMNS))
    )
