"""Grouping and aggregation helpers."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coldtally.functions.text import column


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by ``order_by``, breaking ties on the remaining columns.

    Nulls sort lowest. Uses an aggregate instead of a window, so each task reduces to one row per
    key before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    max_row = F.max(F.struct(*order_by, *other_cols)).alias("_best")
    return df.groupBy(*keys).agg(max_row).select(*keys, "_best.*")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with the row number in ``position``.

    Spark applies the limit in every task before the shuffle, so a large group costs no more than
    a small one.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= n)


def unpivot_values(
    values: Mapping[str, Column | str], name_column: str, value_column: str = "label"
) -> Column:
    """Build a generator of one (name, value) row per entry, so one scan feeds several groupings."""
    entries = (
        F.struct(F.lit(name).alias(name_column), column(value).alias(value_column))
        for name, value in values.items()
    )
    return F.inline(F.array(*entries))


def explode_matches(
    df: DataFrame, output_col: str, conditions: Mapping[object, Column]
) -> DataFrame:
    """Return each row once per matching condition, with the condition's key in ``output_col``."""
    matches = F.array(
        *(F.when(condition, key) for key, condition in conditions.items())
    )
    return df.withColumn(output_col, F.explode(matches)).where(F.isnotnull(output_col))


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of constants, such as summary rows shown even with a zero count."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def percentage(numerator: str, denominator: str) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is zero or null."""
    return F.try_divide(100 * F.col(numerator), F.col(denominator))
