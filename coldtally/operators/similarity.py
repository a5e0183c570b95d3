"""Fuzzy join on strings within an edit distance of one, avoiding an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtally.operators.joins import lookup_join, salted_join
from coldtally.operators.skew import HotValues
from coldtally.storage.scratch import pin

#: Groups with more right-side rows than this are matched by deletion variants, not brute force.
MAX_BRUTE_FORCE_ROWS = 32


def _hash_deletion_variants(
    df: DataFrame, text_column: str, group_keys: Sequence[str], side: str
) -> DataFrame:
    """Hash each full string (position 0) and each of its single-character deletions."""
    position = F.col(f"{side}_place")
    variant = F.concat(
        F.left(text_column, position - 1), F.substr(text_column, position + 1)
    )
    exploded_df = df.withColumn(
        f"{side}_place", F.explode(F.sequence(F.lit(0), F.length(text_column)))
    )
    return exploded_df.select(
        side, position, F.xxhash64(*group_keys, variant).alias("_variant")
    )


def _join_on_variants(
    left_df: DataFrame,
    right_df: DataFrame,
    group_keys: Sequence[str],
    left_column: str,
    right_column: str,
) -> DataFrame:
    """Find candidate matches by deletion variant. Only hashes are replicated, not full rows."""
    left_df = left_df.withColumn("_left", F.xxhash64(*group_keys, left_column))
    right_df = right_df.withColumn("_right", F.xxhash64(*group_keys, right_column))
    candidates_df = (
        _hash_deletion_variants(left_df, left_column, group_keys, "_left")
        .join(
            _hash_deletion_variants(right_df, right_column, group_keys, "_right"),
            "_variant",
        )
        .filter("_left_place = _right_place OR _left_place = 0 OR _right_place = 0")
        .select("_left", "_right")
        .distinct()
    )
    return left_df.join(
        candidates_df.join(right_df, "_right"), [*group_keys, "_left"]
    ).drop("_left", "_right")


def join_within_one_edit(
    left_df: DataFrame,
    right_df: DataFrame,
    group_keys: Sequence[str],
    left_column: str,
    right_column: str,
    hot: HotValues | None = None,
) -> DataFrame:
    """Join rows on ``group_keys`` where their non-empty strings have an edit ``distance`` <= 1.

    Groups with few right-side rows are compared by brute force, salting the ``hot`` left-side keys.
    That would be quadratic for larger groups, which are joined on deletion variants instead.

    Two strings are one edit apart if and only if deleting a character from one gives the other, or
    deleting the same position from both makes them equal. Joining on these variants distributes
    even the largest group across the cluster and produces only matches or near matches.
    """
    sides = left_df.filter(F.length(left_column) > 0), right_df.filter(
        F.length(right_column) > 0
    )
    group_sizes_df = sides[1].groupBy(*group_keys).agg(F.count("*").alias("_rows"))
    large_groups_df = pin(
        group_sizes_df.filter(F.col("_rows") > MAX_BRUTE_FORCE_ROWS).select(*group_keys)
    )
    small_group_sides, large_group_sides = (
        [lookup_join(df, large_groups_df, group_keys, how, hot) for df in sides]
        for how in ("left_anti", "left_semi")
    )
    return (
        salted_join(*small_group_sides, group_keys, "inner", hot)
        .unionByName(
            _join_on_variants(*large_group_sides, group_keys, left_column, right_column)
        )
        .withColumn("distance", F.levenshtein(left_column, right_column, 1))
        .filter(F.col("distance") >= 0)
        .distinct()
    )
