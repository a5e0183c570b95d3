"""Test skew handling. A third of the rows are duplicates that compress too well for Spark to detect."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtally.operators import skew
from coldtally.operators.joins import lookup_join, lookup_join_grouped
from coldtally.operators.reconcile import Reconciliation
from coldtally.operators.skew import HotValues, find_hot_values
from coldtally.sources.tables import Tables
from tests.support.results import physical_plan, sorted_rows

ROW_COUNT = 30_000


@pytest.fixture(scope="module")
def ids(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    return session.range(0, ROW_COUNT, numPartitions=24).withColumn(
        "n", F.expr("if(id % 3 = 0, 0, id)")
    )


def largest_partition_share(df: DataFrame) -> float:
    sizes = [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_finds_hot_values_per_column_including_null(spark, ids):
    df = ids.selectExpr("id", "n", "if(id % 50 = 0, NULL, string(id % 999)) AS text")
    assert find_hot_values(df, df.columns).by_column == {
        "id": [],
        "n": [0],
        "text": [None],
    }
    assert find_hot_values(spark.range(5), ["id"]).by_column == {"id": []}


def test_hot_value_detection_samples_files_of_large_table(ids, folder, monkeypatch):
    ids.withColumn("file", F.spark_partition_id()).write.parquet(folder.path)
    monkeypatch.setattr(skew, "SCAN_BYTES", 80_000)
    stored_df = ids.sparkSession.read.parquet(folder.path).withColumnRenamed("n", "key")
    hot_values = find_hot_values(stored_df, ["key", "file"]).by_column
    assert hot_values["key"] == [0] and len(hot_values["file"]) < 24
    assert find_hot_values(ids, ["n"]).by_column == {"n": [0]}


@pytest.mark.parametrize("how", ["left", "inner", "left_anti", "left_semi"])
@pytest.mark.parametrize("row_tag", ["id", None])
def test_salted_join_matches_unsalted_join(ids, how, row_tag):
    df = ids.selectExpr("id", "nullif(n % 7, 1) AS key")
    lookup_df = ids.filter("id < 4").selectExpr("nullif(id, 1) AS key", "id AS value")
    salted = lookup_join(
        df, lookup_df, ["key"], how, HotValues({"key": [0, None, 6, 99]}, row_tag)
    )
    assert sorted_rows(salted) == sorted_rows(lookup_join(df, lookup_df, ["key"], how))


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_grouped_lookup_join_avoids_extra_shuffle_and_distributes_null_keys(ids, how):
    df = ids.selectExpr("id", "string(nullif(n, 0)) AS key")
    lookup_df = ids.groupBy(F.expr("string(id % 20000)").alias("key")).count()
    joined = lookup_join_grouped(
        df, lookup_df, ["key"], how, HotValues({"key": [None]}, "id")
    )
    expected = df.join(lookup_df, "key", how)
    assert sorted_rows(joined, *expected.columns) == sorted_rows(expected)
    assert (
        physical_plan(joined).count("Exchange") == 2
        and largest_partition_share(joined) < 0.12
    )


def test_reconciliation_balances_duplicates_across_partitions_without_aqe(ids):
    order_expr = "concat('P', n) AS order_code"
    serial_expr = "concat('S', n)"
    delivery_exprs = "1 AS site_id", "true AS is_delivered"
    frames = {
        "shipment_stage": ids.selectExpr(
            order_expr, f"{serial_expr} AS logger", *delivery_exprs
        ),
        "registry_items": ids.selectExpr("id", "n AS fk_order", "n AS fk_device"),
        "registry_orders": ids.filter("id = n").selectExpr("id", order_expr),
        "registry_devices": ids.filter("id = n").selectExpr(
            "id", f"{serial_expr} AS serial_number"
        ),
        "sla_exclusions": ids.filter("id = 1").selectExpr(order_expr),
    }
    recon = Reconciliation(ids.sparkSession, Tables(ids.sparkSession, frames=frames))
    matched = recon.shipments.filter("status = 'inserido'")
    for df in (recon.registry.registrations, matched, recon.sla_items()):
        assert largest_partition_share(df) < 0.12
