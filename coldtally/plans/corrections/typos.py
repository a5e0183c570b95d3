"""Find pending loggers whose serial was mistyped in the stage or in the registry."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldtally.functions.text import normalize_serial
from coldtally.operators.joins import lookup_join
from coldtally.operators.matching import greedy_matching
from coldtally.operators.reconcile import Reconciliation, reconcile
from coldtally.operators.similarity import join_within_one_edit
from coldtally.plans.corrections.unmatched import UnmatchedPairs
from coldtally.sources.tables import Source
from coldtally.storage.scratch import pin
from coldtally.vocabulary import PAIR_KEYS


def _find_typo_candidates(recon: Reconciliation) -> DataFrame:
    """Join each order's pending and registry-only pairs on normalized serials within one edit."""

    def prepare_join_side(prefix: str, pairs: DataFrame) -> DataFrame:
        rows = pairs.select(*PAIR_KEYS, normalize_serial("logger_key"))
        return rows.toDF("order_key", f"{prefix}_logger", f"{prefix}_bare")

    unmatched = UnmatchedPairs(recon)
    pending = prepare_join_side("stage", unmatched.pending)
    registry_only = prepare_join_side("registry", unmatched.registry_only)
    orders = registry_only.select("order_key").distinct()
    pending = pin(
        lookup_join(pending, orders, ["order_key"], "left_semi", recon.hot_keys)
    )
    serial_cols = "stage_bare", "registry_bare"
    candidates = join_within_one_edit(
        pending, registry_only, ["order_key"], *serial_cols, recon.hot_keys
    )
    return candidates.select("order_key", "stage_logger", "registry_logger", "distance")


def typo_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest similar registered serials from the same order for each pending logger."""
    # Window partitions stay small: matches per serial are bounded regardless of order size.
    is_unique_match = [
        F.count("*").over(Window.partitionBy("order_key", logger_col)) == 1
        for logger_col in ("stage_logger", "registry_logger")
    ]
    candidates = _find_typo_candidates(reconcile(spark, source))
    return candidates.withColumn("unambiguous", is_unique_match[0] & is_unique_match[1])


def typo_assignment(spark: SparkSession, source: Source) -> DataFrame:
    """Match pending loggers one-to-one with similar serials in the same order, closest first."""
    candidates = _find_typo_candidates(reconcile(spark, source))
    return greedy_matching(
        candidates, "order_key", "stage_logger", "registry_logger", "distance"
    )
