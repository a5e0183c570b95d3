"""Compare SplitWindow with native Spark windows on groups and ties that span many partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from coldtally.operators.windows import SplitWindow, range_partition
from tests.support.results import sorted_rows


@pytest.fixture(scope="module")
def rows(scattered):
    return scattered.range(0, 2_000, numPartitions=16).selectExpr(
        "id",
        "CASE WHEN id % 10 < 6 THEN NULL WHEN id % 10 < 9 THEN 'big' ELSE string(id % 97) END AS g",
        "CASE WHEN id % 7 < 5 THEN 5 WHEN id % 13 > 0 THEN id % 11 END AS score",
    )


@pytest.mark.parametrize("within", [["g"], []])
def test_rank_and_row_number(rows, within):
    order_by = [F.desc_nulls_last("score")]
    window = Window.partitionBy(*within).orderBy(*order_by)
    expected = rows.withColumns(
        {"rank": F.rank().over(window), "n": F.row_number().over(window)}
    )
    actual = SplitWindow(rows, within, order_by).rank("rank", ["score"], "n")
    assert sorted_rows(actual, "id", "rank") == sorted_rows(expected, "id", "rank")
    assert sorted_rows(actual, *within, "score", "n") == sorted_rows(
        expected, *within, "score", "n"
    )


def test_row_number_within_subgroup(rows):
    subgroup_df = rows.withColumn("kind", F.expr("nullif(id % 3, 0)"))
    actual = SplitWindow(subgroup_df, ["g"], ["id"]).rank(
        "rank", ["id"], "n", own="kind"
    )
    row_number = F.row_number().over(Window.partitionBy("g", "kind").orderBy("id"))
    assert sorted_rows(actual, "id", "own") == sorted_rows(
        subgroup_df.select("id", row_number)
    )


def test_running_sums(rows):
    window = Window.partitionBy("g").orderBy("score", "id")
    actual = SplitWindow(rows, ["g"], ["score", "id"]).running_sums(total="id")
    assert sorted_rows(actual) == sorted_rows(
        rows.withColumn("total", F.sum("id").over(window))
    )


def test_lag_and_lead(rows):
    window = Window.partitionBy("g").orderBy("id")
    record = F.struct("id", "score")
    functions = {"n": F.row_number(), "previous": F.lag(record), "next": F.lead(record)}
    expected = rows.withColumns({name: f.over(window) for name, f in functions.items()})
    actual = SplitWindow(rows, ["g"], ["id"]).with_neighbours("n", "score")
    assert actual.orderBy("id").collect() == expected.orderBy("id").collect()


def test_range_partition_avoids_skew_from_duplicates(rows):
    partition_sizes = (
        range_partition(rows.select("score"), "score").groupBy("_slice").count()
    )
    assert max(count for _, count in partition_sizes.collect()) < 0.35 * rows.count()
