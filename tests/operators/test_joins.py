from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from coldtally.operators.grouping import (
    create_literal_df,
    max_row_per_key,
    top_n_per_key,
)
from coldtally.operators.joins import join_within_days, lookup_join, union_all
from tests.support.results import physical_plan, sorted_rows


@pytest.fixture(scope="module")
def touchy(spark):
    """Return a session with Spark's default skew handling and thresholds scaled down to kilobytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k"
    )
    return session


@pytest.mark.parametrize("how", ["left", "inner", "left_anti", "left_semi"])
@pytest.mark.parametrize("hot", ["'0'", "NULL"])
def test_lookup_join_splits_skewed_partition_unlike_plain_join(touchy, how, hot):
    ids = touchy.range(0, 60_000, numPartitions=8)
    df = ids.selectExpr(
        f"if(id % 3 = 0, {hot}, string(id)) AS key", "xxhash64(id) AS load"
    )
    lookup_df = ids.groupBy(F.expr("string(id % 500)").alias("key")).count()

    def uses_skew_join(joined) -> bool:
        aggregated = joined.groupBy("key").agg(*map(F.max, joined.columns[1:]))
        aggregated.toArrow()
        return "skew=true" in physical_plan(aggregated)

    assert uses_skew_join(lookup_join(df, lookup_df, ["key"], how))
    assert not uses_skew_join(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("days", [0, 3])
def test_join_within_days_matches_brute_force(spark, days):
    dates = [None, *(date(1969, 12, 15) + timedelta(n) for n in range(40))]
    left = create_literal_df(
        spark, [(key, day) for key in (1, 2) for day in dates], "key int, a date"
    )
    right = left.toDF("key", "b")
    all_pairs = left.join(right, "key").withColumn("days_apart", F.datediff("b", "a"))
    expected = all_pairs.filter(F.abs("days_apart") <= days)
    assert sorted_rows(
        join_within_days(left, right, ["key"], "a", "b", days)
    ) == sorted_rows(expected)


def test_union_fills_missing_columns_with_null(spark):
    dfs = [
        create_literal_df(spark, [(1, 2)], "a int, b int"),
        create_literal_df(spark, [(3,)], "b int"),
    ]
    assert sorted_rows(union_all(dfs)) == [(1, 2), (None, 3)]


def test_max_row_per_key_is_independent_of_input_order(spark):
    rows = [("k", None, "z"), ("k", 1, None), ("k", 1, "b"), ("k", 1, "a")]
    for ordered_rows in (rows, rows[::-1]):
        df = create_literal_df(
            spark, ordered_rows, "key string, version int, value string"
        )
        assert sorted_rows(max_row_per_key(df, ["key"], ["version"])) == [("k", 1, "b")]


def test_top_n_per_key_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_key(
        spark.range(100).withColumn("g", F.col("id") % 2), ["g"], [F.desc("id")], 2
    )
    assert sorted_rows(top_df) == [(96, 0, 2), (97, 1, 2), (98, 0, 1), (99, 1, 1)]
    assert "row_number(), 2, Partial" in physical_plan(top_df)
