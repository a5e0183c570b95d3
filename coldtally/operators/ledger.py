"""Persisted reconciliation state, updated incrementally from the two change feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtally.functions.text import has_pair
from coldtally.operators.joins import union_all
from coldtally.operators.reconcile import status, with_pair_keys
from coldtally.operators.registry import Registry
from coldtally.operators.tasks import run_concurrently
from coldtally.sources.tables import Tables
from coldtally.storage.keyed import FEED_ORDER, KeyedTable
from coldtally.storage.paths import Location
from coldtally.storage.scratch import pin
from coldtally.vocabulary import PAIR_KEYS


class Ledger:
    """Stores the latest state of every shipped pair and registry item under ``folder``.

    Each batch writes only its own changes. To recompute the affected pairs, the stored tables are
    filtered to those pairs before any aggregation or join.
    """

    def __init__(
        self, tables: Tables, folder: Location, shipped: DataFrame | None = None
    ):
        """Open the ledger, initializing a new one from the registry items and ``shipped`` pairs."""
        self._spark = tables.spark
        self._registry = Registry(tables)
        self.shipments = KeyedTable(folder / "shipments", PAIR_KEYS)
        self.registrations = KeyedTable(folder / "registrations", ["item_id"])
        run_concurrently(
            self._spark,
            [
                lambda: self.shipments.create(
                    _to_shipment_changes(tables["stage_changes"]), shipped
                ),
                lambda: self.registrations.create(
                    _to_registration_changes(
                        self._registry.resolved(tables["registry_changes"], "left")
                    ),
                    self._registry.registrations.select("item_id", *PAIR_KEYS),
                ),
            ],
        )

    def apply(
        self, stage_changes: DataFrame, registry_changes: DataFrame, batch: int
    ) -> DataFrame:
        """Merge a batch and return every potentially affected pair with its new ``status``.

        The status is null for pairs missing from the stage. Idempotent: replaying the same batch
        number, such as after a restart, merges nothing and returns the same result.
        """
        run_concurrently(
            self._spark,
            [
                lambda: self.shipments.merge(
                    _to_shipment_changes(stage_changes), batch
                ),
                lambda: self._merge_items(registry_changes, batch),
            ],
        )
        changed_items = self.registrations.last_changes()
        # A reassigned or deleted item also affects the pair it previously registered.
        previous_items = self.registrations.read(
            only=changed_items.select("item_id"), before=batch
        )
        change_dfs = (self.shipments.last_changes(), changed_items, previous_items)
        affected_pairs = pin(
            union_all(df.select(*PAIR_KEYS) for df in change_dfs).dropna().distinct()
        )

        registered = self.registrations.read(
            only=affected_pairs, hot=self._registry.hot_pairs
        )
        return affected_pairs.join(
            with_status(self.shipments.read(affected_pairs), registered),
            PAIR_KEYS,
            "left",
        )

    def _merge_items(self, changes: DataFrame, batch: int) -> None:
        with self._registry.resolving(changes, "left") as resolved:
            self.registrations.merge(_to_registration_changes(resolved), batch)


def with_status(shipments: DataFrame, registrations: DataFrame) -> DataFrame:
    """Add a ``status`` column to a DataFrame with one row per shipped pair."""
    registered = (
        registrations.select(*PAIR_KEYS)
        .distinct()
        .withColumn("_registered", F.lit(True))
    )
    joined = shipments.join(registered, PAIR_KEYS, "left")
    return joined.withColumn("status", status(F.col("_registered"))).drop("_registered")


def _to_registration_changes(resolved: DataFrame) -> DataFrame:
    """Convert item changes to registration changes, treating items without a pair as deletes."""
    is_deleted = (F.col("is_deleted") | ~has_pair()).alias("is_deleted")
    return resolved.select("item_id", *PAIR_KEYS, *FEED_ORDER, is_deleted)


def _to_shipment_changes(changes: DataFrame) -> DataFrame:
    state_cols = ["is_deleted", "is_delivered", "site_id", "delivery_time"]
    return (
        with_pair_keys(changes)
        .filter(has_pair())
        .select(*PAIR_KEYS, *FEED_ORDER, *state_cols)
    )
