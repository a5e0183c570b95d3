"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtally.operators.skew import HotValues, salt_hot_keys


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, hot: HotValues
) -> DataFrame:
    """Equi-join ``df`` to a stored table with unique keys, salting the ``hot`` keys of ``df``."""
    df, lookup_df, keys = salt_hot_keys(df, lookup_df, keys, hot)
    return df.join(lookup_df, keys, how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotValues | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with one or a few rows per key.

    Known ``hot`` keys are salted; other skew is left to adaptive query execution (AQE). AQE splits
    a join partition only if both sides come directly from a shuffle and nothing downstream relies
    on the join's partitioning. A plain join to a table that was just grouped by the same keys meets
    neither condition. Null-safe equality shuffles on different key expressions, restoring both.

    Null keys match each other, so filter them out of ``lookup_df`` if they must not match.
    """
    df, lookup_df, keys = salt_hot_keys(df, lookup_df, keys, hot)
    key_aliases = {key: f"_their_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    joined = df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    )
    return joined.drop("_salt", *key_aliases.values())


def may_be_hot(keys: Sequence[str], hot: HotValues) -> bool:
    """Return whether a non-null key can be hot, which requires a hot value in every key column."""
    return all(set(hot.by_column.get(key, ())) - {None} for key in keys)


def lookup_join_grouped(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, hot: HotValues
) -> DataFrame:
    """Variant of ``lookup_join`` for a table just grouped by these trimmed, non-null string keys.

    Unless a key may be hot, the join reuses the partitioning of ``lookup_df`` to avoid reshuffling
    it. Null keys in ``df`` are spread across partitions using placeholders that cannot equal any
    trimmed key.
    """
    if may_be_hot(keys, hot):
        return lookup_join(df, lookup_df, keys, how, hot)
    if how == "inner":
        return df.join(lookup_df, list(keys))
    null_salt = (
        F.col(hot.row_tag) if hot.row_tag in df.columns else F.spark_partition_id()
    )
    join_keys = {
        f"_joined_{key}": F.coalesce(key, F.concat(F.lit(" "), null_salt))
        for key in keys
    }
    renamed_lookup = lookup_df.withColumnsRenamed(
        dict(zip(keys, join_keys, strict=True))
    )
    return (
        df.withColumns(join_keys)
        .join(renamed_lookup, list(join_keys), how)
        .drop(*join_keys)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def join_within_days(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_date_col: str,
    right_date_col: str,
    max_days: int,
    hot: HotValues | None = None,
) -> DataFrame:
    """Join rows with equal keys and dates at most ``max_days`` apart. Null dates never match.

    ``days_apart`` is the right date minus the left. Dates are split into window-sized buckets,
    turning the range join into an equi-join: each right row spans at most two buckets. If ``right``
    has one row per key and day, each left row has at most one match per day of the window.
    """

    def date_bucket(date_col: str, offset: int) -> Column:
        return F.floor((F.unix_date(date_col) + offset) / (2 * max_days + 1))

    left, right, keys = salt_hot_keys(left, right, keys, hot)
    right_buckets = F.explode(
        F.sequence(
            date_bucket(right_date_col, -max_days),
            date_bucket(right_date_col, max_days),
        )
    )
    bucketed_left = left.withColumn("_stretch", date_bucket(left_date_col, 0))
    bucketed_right = right.withColumn("_stretch", right_buckets)
    return (
        lookup_join(bucketed_left, bucketed_right, [*keys, "_stretch"], "inner")
        .withColumn("days_apart", F.datediff(right_date_col, left_date_col))
        .filter(F.abs("days_apart") <= max_days)
        .drop("_stretch")
    )
