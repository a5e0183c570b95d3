"""Datasets derived from the order registry.

A *registration* is an item that references an existing order with a code and an existing device
with a serial number. The trimmed code and serial number form its *pair*.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtally.functions.text import normalize_key
from coldtally.operators.joins import lookup_join, salted_join
from coldtally.operators.skew import HOT_SHARE_DENOMINATOR, HotValues, find_hot_values
from coldtally.sources.tables import Tables
from coldtally.storage.scratch import pin, unpin
from coldtally.vocabulary import PAIR_KEYS


def aggregate_by_pair(registrations_df: DataFrame) -> DataFrame:
    """Return one row per pair, with its ``registrations`` count and ``first_included_at``."""
    return registrations_df.groupBy(*PAIR_KEYS).agg(
        F.count("*").alias("registrations"),
        F.min("included_at").alias("first_included_at"),
    )


class Registry:
    """Lazy plans over the registry tables and SLA exclusions. No table is assumed to be small."""

    def __init__(self, tables: Tables):
        self._tables = tables

    @cached_property
    def orders(self) -> DataFrame:
        """Orders that have a code: ``fk_order``, ``order_key``, ``client``."""
        orders_df = self._tables["registry_orders"].select(
            F.col("id").alias("fk_order"),
            normalize_key("order_code").alias("order_key"),
            "client",
        )
        return orders_df.filter(F.isnotnull("order_key"))

    @cached_property
    def devices(self) -> DataFrame:
        """Devices that have a serial number: ``fk_device``, ``logger_key``."""
        devices_df = self._tables["registry_devices"].select(
            F.col("id").alias("fk_device"),
            normalize_key("serial_number").alias("logger_key"),
        )
        return devices_df.filter(F.isnotnull("logger_key"))

    @cached_property
    def items(self) -> DataFrame:
        """All items, with ``id`` renamed to ``item_id``."""
        return self._tables["registry_items"].withColumnRenamed("id", "item_id")

    @cached_property
    def hot_ids(self) -> HotValues:
        """Hot order ids and device ids in the items table."""
        return find_hot_values(self.items, ["fk_order", "fk_device"], "item_id")

    @cached_property
    def hot_pairs(self) -> HotValues:
        """Pair keys for the hot ids. Empty unless there are both hot orders and hot devices."""
        hot_ids, hot_keys = self.hot_ids.by_column, {}
        if all(hot_ids.values()):
            for lookup_df, foreign_key, key in zip(
                (self.orders, self.devices), hot_ids, PAIR_KEYS, strict=True
            ):
                keys_df = lookup_df.filter(
                    F.col(foreign_key).isin(hot_ids[foreign_key])
                ).select(key)
                hot_keys[key] = [
                    row[key] for row in keys_df.take(HOT_SHARE_DENOMINATOR)
                ]
        return HotValues(hot_keys, "item_id")

    def resolved(
        self, items_df: DataFrame, how: str = "inner", orders: DataFrame | None = None
    ) -> DataFrame:
        """Look up each item's pair keys and client. An inner join keeps only registrations.

        Pass ``orders`` to join against a subset of the orders or to add extra order columns.
        """
        orders = self.orders if orders is None else orders
        resolved_df = salted_join(
            items_df, self.devices, ["fk_device"], how, self.hot_ids
        )
        resolved_df = salted_join(resolved_df, orders, ["fk_order"], how, self.hot_ids)
        return resolved_df.drop("fk_order", "fk_device")

    @cached_property
    def registrations(self) -> DataFrame:
        """One row per registration: ``item_id``, ``included_at``, the pair keys and ``client``."""
        return self.resolved(self.items)

    @property
    def pairs(self) -> DataFrame:
        """One row per registered pair, with its ``registrations`` and ``first_included_at``."""
        return aggregate_by_pair(self.registrations)

    @cached_property
    def registered_orders(self) -> DataFrame:
        """Distinct ``order_key`` values that have a registration.

        Order ids are deduplicated before the second join, so hot orders cannot skew it.
        """
        valid_items_df = salted_join(
            self.items, self.devices, ["fk_device"], "left_semi", self.hot_ids
        )
        order_ids_df = valid_items_df.select("fk_order").distinct()
        return (
            self.orders.join(order_ids_df, "fk_order", "left_semi")
            .select("order_key")
            .distinct()
        )

    @cached_property
    def excluded_orders(self) -> DataFrame:
        """One row per ``order_key`` excluded from the SLA, with its entry count in ``listed``."""
        exclusions_df = self._tables["sla_exclusions"].select(
            normalize_key("order_code").alias("order_key")
        )
        return (
            exclusions_df.dropna()
            .groupBy("order_key")
            .agg(F.count("*").alias("listed"))
        )

    def not_excluded(self, df: DataFrame) -> DataFrame:
        """Drop rows whose order is excluded from the SLA."""
        return lookup_join(df, self.excluded_orders, ["order_key"], "left_anti")

    @cached_property
    def sla_registrations(self) -> DataFrame:
        """Registrations whose order is not excluded from the SLA.

        Exclusions are applied to the orders before the join, when there are fewer rows to filter.
        """
        return self.resolved(self.items, orders=self.not_excluded(self.orders))

    @contextmanager
    def resolving(self, batch_df: DataFrame, how: str = "inner") -> Iterator[DataFrame]:
        """Resolve a batch of items like ``resolved``. Use the result only inside the block.

        The batch is materialized so Spark knows its size. Orders and devices are then filtered to
        the referenced ids during the scan, so a small batch shuffles neither table.
        """
        resolved_df = items_df = pin(batch_df)
        hot = find_hot_values(items_df, ["fk_order", "fk_device"])
        for lookup_df, foreign_key in (
            (self.devices, "fk_device"),
            (self.orders, "fk_order"),
        ):
            referenced_df = lookup_df.join(
                items_df.select(foreign_key).distinct(), foreign_key, "left_semi"
            )
            resolved_df = salted_join(
                resolved_df, referenced_df, [foreign_key], how, hot
            ).drop(foreign_key)
        try:
            yield resolved_df
        finally:
            unpin(items_df)
