"""Unmatched pairs (pending and registry-only) used as input to the correction jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtally.operators.joins import lookup_join
from coldtally.operators.reconcile import Reconciliation
from coldtally.storage.scratch import pin
from coldtally.vocabulary import PAIR_KEYS


class UnmatchedPairs:
    """The ``pending`` and ``registry_only`` pairs, computed in one pass and materialized."""

    def __init__(self, recon: Reconciliation):
        is_pending = F.col("is_delivered") & F.isnull("registrations")
        pairs = recon.all_pairs.filter(is_pending | F.isnull("is_delivered"))
        pairs = pin(pairs.select(*PAIR_KEYS, "is_delivered", "delivery_time"))
        self.pending = pairs.filter("is_delivered").select(*PAIR_KEYS, "delivery_time")
        self.registry_only = pairs.filter(F.isnull("is_delivered")).select(*PAIR_KEYS)
        self._registry = recon.registry

    def registry_only_registrations(self) -> DataFrame:
        """Return the individual registration rows for the registry-only pairs."""
        registry = self._registry
        pairs = self.registry_only
        orders = registry.orders.join(
            pairs.select("order_key").distinct(), "order_key", "semi"
        )
        candidates = registry.resolved(registry.items, orders=orders)
        return lookup_join(
            candidates, pairs, PAIR_KEYS, "left_semi", registry.hot_pairs
        )
