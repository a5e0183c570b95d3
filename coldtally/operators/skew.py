"""Detect hot values and salt skewed joins.

Adaptive query execution splits join partitions by compressed size. That handles ordinary skew, but
repetitive rows compress so well that they go undetected. The few hottest values are therefore
identified up front and salted explicitly.
"""

from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A value is hot if it occurs in more than 1/N of the rows, so a column has fewer than N of them.
HOT_SHARE_DENOMINATOR = 100

#: Target sample size in stored bytes, roughly tens of thousands of rows.
_SAMPLE_BYTES = 1 << 20

#: Approximate total size of the files scanned for the sample, regardless of table size.
SCAN_BYTES = 64 << 30


@dataclass(frozen=True)
class HotValues:
    """Per-column values, including null, that occur in a large share of the rows.

    ``row_tag`` optionally names a column that distinguishes otherwise duplicate rows.
    """

    by_column: Mapping[str, Sequence]
    row_tag: str | None = None


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_values(
    df: DataFrame, columns: Sequence[str], row_tag: str | None = None
) -> HotValues:
    """Find hot values by sampling a stored table. They affect query plans but never results.

    Skips tables small enough to broadcast and tables of unknown size, such as database tables,
    which would have to be fetched again.
    """
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    hot_by_column = {name: [] for name in columns}
    if not max(sql_conf.autoBroadcastJoinThreshold(), 0) < size_bytes < 2**60:
        return HotValues(hot_by_column, row_tag)

    if num_buckets := size_bytes // SCAN_BYTES:
        # Spark prunes the other files during listing. Non-file sources are scanned in full.
        with suppress(AnalysisException):
            file_hash = F.hash(df.metadataColumn("_metadata")["file_path"])
            df, size_bytes = (
                df.filter(F.pmod(file_hash, F.lit(num_buckets)) == 0),
                size_bytes // num_buckets,
            )

    counts = (
        df.sample(fraction=min(_SAMPLE_BYTES / size_bytes, 1.0), seed=0)
        .groupingSets([[], *([name] for name in columns)], *columns)
        .agg(
            F.count("*").alias("_rows"),
            F.array(*map(F.grouping, columns)).alias("_rolled_up"),
        )
        .orderBy(F.desc("_rows"))
        .take(HOT_SHARE_DENOMINATOR * len(columns))
    )
    for row in counts:
        for name, is_rolled_up in zip(columns, row["_rolled_up"], strict=True):
            if (
                not is_rolled_up
                and row["_rows"] * HOT_SHARE_DENOMINATOR > counts[0]["_rows"]
            ):
                hot_by_column[name].append(row[name])
    return HotValues(hot_by_column, row_tag)


def salt_hot_keys(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], hot: HotValues | None
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both join sides and the join keys, salted to spread hot keys across tasks.

    A key is hot if all its columns hold hot values. Its ``rows`` get a ``_salt`` from the row tag,
    falling back to the partition id; both are stable across task retries. Matching ``lookup_df``
    rows are replicated for every salt. Other keys, and joins without hot keys, are unaffected.
    """
    if not (hot and all(hot.by_column.get(key) for key in keys)):
        return rows, lookup_df, list(keys)

    def has_hot_value(key: str) -> Column:
        values = hot.by_column[key]
        matches_non_null = F.col(key).isin(
            [value for value in values if value is not None]
        )
        return matches_non_null | F.isnull(key) if None in values else matches_non_null

    is_hot = reduce(Column.__and__, map(has_hot_value, keys))
    num_salts = F.when(is_hot, shuffle_partitions(rows.sparkSession)).otherwise(1)
    salt_source = (
        F.hash(hot.row_tag) if hot.row_tag in rows.columns else F.spark_partition_id()
    )
    return (
        rows.withColumn("_salt", F.pmod(salt_source, num_salts)),
        lookup_df.withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))),
        [*keys, "_salt"],
    )
