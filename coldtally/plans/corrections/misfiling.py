"""Detect pending loggers that were registered on time but under the wrong order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtally.operators.joins import join_within_days
from coldtally.operators.reconcile import reconcile
from coldtally.plans.corrections.unmatched import UnmatchedPairs
from coldtally.sources.tables import Source
from coldtally.vocabulary import PAIR_KEYS

#: A registration within this many days before or after a delivery is a candidate match.
WINDOW_DAYS = 7


def misfiled_loggers(
    spark: SparkSession, source: Source, *, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Find pending loggers registered under another order near delivery, with the best match.

    Registrations are pre-aggregated to one row per logger and day, so a placeholder serial with
    many rows on both sides does not cause a join explosion.
    """
    recon = reconcile(spark, source)
    unmatched = UnmatchedPairs(recon)
    entry = F.struct("item_id", F.col("order_key").alias("filed_under"))
    candidates = (
        unmatched.registry_only_registrations()
        .groupBy("logger_key", F.to_date("included_at").alias("included_on"))
        .agg(F.count("*").alias("entries"), F.min(entry).alias("entry"))
    )
    pending = unmatched.pending.withColumn("delivered_on", F.to_date("delivery_time"))
    best_match = F.min(F.struct(F.abs("days_apart"), "entry", "days_apart"))
    date_cols = "delivered_on", "included_on"
    return (
        join_within_days(
            pending, candidates, ["logger_key"], *date_cols, window_days, recon.hot_keys
        )
        .groupBy(*PAIR_KEYS)
        .agg(best_match.alias("best"), F.sum("entries").alias("matches"))
        .select(*PAIR_KEYS, "best.entry.*", "best.days_apart", "matches")
    )
