"""Integrity checks for registry rows that make the reconciliation incorrect or ambiguous."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtally.functions.text import normalize_key
from coldtally.operators.grouping import explode_matches
from coldtally.operators.joins import lookup_join, salted_join, union_all
from coldtally.operators.registry import Registry
from coldtally.operators.skew import HotValues
from coldtally.sources.tables import Source, Tables
from coldtally.storage.scratch import pin
from coldtally.vocabulary import PAIR_KEYS


def registry_integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report blank or duplicate keys, invalid foreign keys, missing timestamps and empty orders."""
    tables = Tables.of(spark, source)
    registry = Registry(tables)
    orders = tables["registry_orders"].select(
        "id", normalize_key("order_code").alias("order_key")
    )
    devices = tables["registry_devices"].select(
        "id", normalize_key("serial_number").alias("logger_key")
    )
    items = registry.items.withColumn("id", F.col("item_id"))

    def build_fk_lookup(rows: DataFrame, entity: str) -> DataFrame:
        return rows.withColumnRenamed("id", f"fk_{entity}").withColumn(
            f"has_{entity}", F.lit(True)
        )

    referenced_orders = (
        items.select(F.col("fk_order").alias("id"))
        .distinct()
        .withColumn("used", F.lit(True))
    )
    hot = registry.hot_ids
    resolved = salted_join(
        items, build_fk_lookup(devices, "device"), ["fk_device"], "left", hot
    )
    resolved = pin(
        salted_join(
            resolved, build_fk_lookup(orders, "order"), ["fk_order"], "left", hot
        )
    )
    faults_by_table = {
        "registry_orders": _explode_faults(
            _with_first_duplicate_id(orders, ["order_key"]).join(
                referenced_orders, "id", "left"
            ),
            blank_code=F.isnull("order_key"),
            duplicate_code=_is_later_duplicate(),
            no_items=F.isnull("used"),
        ),
        "registry_devices": _explode_faults(
            _with_first_duplicate_id(devices, ["logger_key"]),
            blank_serial=F.isnull("logger_key"),
            duplicate_serial=_is_later_duplicate(),
        ),
        "registry_items": _explode_faults(
            _with_first_duplicate_id(resolved, PAIR_KEYS, registry.hot_pairs),
            null_order=F.isnull("fk_order"),
            null_device=F.isnull("fk_device"),
            unknown_order=F.isnotnull("fk_order") & F.isnull("has_order"),
            unknown_device=F.isnotnull("fk_device") & F.isnull("has_device"),
            no_time=F.isnull("included_at"),
            duplicate_pair=_is_later_duplicate(),
        ),
    }
    return union_all(
        rows.select(
            F.lit(table_name).alias("source_table"),
            F.col("id").alias("row_id"),
            "fault",
        )
        for table_name, rows in faults_by_table.items()
    )


def _explode_faults(rows: DataFrame, **conditions: Column) -> DataFrame:
    return explode_matches(rows, "fault", conditions)


def _with_first_duplicate_id(
    rows: DataFrame, keys: Sequence[str], hot: HotValues | None = None
) -> DataFrame:
    """Add ``first_id``, the lowest id per key, to rows whose key is duplicated."""
    duplicate_keys = (
        rows.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.min("id").alias("first_id"), F.count("*").alias("twins"))
        .filter("twins > 1")
    )
    return lookup_join(rows, duplicate_keys, keys, hot=hot)


def _is_later_duplicate() -> Column:
    return F.col("id") > F.col("first_id")
