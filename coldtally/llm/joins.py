"""Skew-aware join of rows to their group's aggregates, for when one group dominates the corpus."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtally.operators.joins import lookup_join
from coldtally.operators.skew import shuffle_partitions

#: Groups broadcast per shuffle partition. Any other group fills at most a quarter of a partition.
_HOT_GROUPS_PER_PARTITION = 4


def join_skewed_groups(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    size_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a narrow, materialized ``groups`` table with row counts in ``size_col``.

    A fixed number of the largest groups are broadcast, so their rows are never shuffled. The
    remaining groups are too small to skew a partition. The join is null-safe. ``df`` is scanned
    twice, so it should be cheap to read.
    """
    max_hot_groups = _HOT_GROUPS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    hot_groups = F.broadcast(
        groups.orderBy(F.desc(size_col), *keys).limit(max_hot_groups)
    )
    non_skewed_df = lookup_join(df, hot_groups, keys, "left_anti")
    return lookup_join(df, hot_groups, keys, "inner").unionByName(
        lookup_join(non_skewed_df, groups, keys, how)
    )
