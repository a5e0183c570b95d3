"""Unsupervised record linkage between registry-only pairs and pending pairs.

Already registered deliveries serve as decoys: any similarity between one of them and a
registry-only pair is coincidental. The frequency of each comparison pattern per decoy estimates
its chance frequency among pending pairs, and the excess is attributed to true matches
(the target-decoy method; Elias and Gygi, 2007).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtally.functions.text import normalize_serial
from coldtally.operators.joins import join_within_days, lookup_join, union_all
from coldtally.operators.reconcile import reconcile
from coldtally.operators.similarity import join_within_one_edit
from coldtally.operators.skew import find_hot_values
from coldtally.sources.tables import Source
from coldtally.storage.paths import publish
from coldtally.storage.scratch import output_folder, pin
from coldtally.vocabulary import PAIR_KEYS

#: Lower bounds of the timing bands, in days from delivery to registration.
TIMING_BANDS = (-7, -1, 3, 8, 15)

#: Edit distance at or above which two codes are considered unrelated.
_UNRELATED_EDIT_DISTANCE = 2

#: Additive smoothing for a pattern's expected chance count, to limit the odds of rare patterns.
_SMOOTHING = 0.5

_PATTERN_COLUMNS = ["serial_edits", "order_edits", "timing_band", "is_crowded"]
_REGISTRY_ENTRY_COLUMNS = ["registry_order", "registry_logger", "filing"]


def learned_pair_linkage(
    spark: SparkSession,
    source: Source,
    *,
    window_days: int = 30,
    output: str | None = None,
) -> DataFrame:
    """Estimate match probabilities between pending pairs and similar registry-only pairs.

    Candidates are within one edit in serial or in order code, or have the same serial and were
    registered within ``window_days`` of the delivery. Probabilities sum to less than 1 for each
    pending pair and for each registry pair.

    Registry pairs with the same serial and registration date are indistinguishable if their order
    codes are unrelated to the pending one. They are collapsed into one shared row identified only
    by ``filing``, with their count in ``alike`` and the per-pair probability. A pair that has its
    own row for that pending pair is excluded from the shared row.

    Writes the pairs of each filing to ``<output>/filings`` and the learned pattern odds to
    ``<output>/patterns``.
    """
    normalized_keys = {
        "code": normalize_serial("order_key"),
        "serial": normalize_serial("logger_key"),
    }
    pairs = pin(reconcile(spark, source).all_pairs.withColumns(normalized_keys))
    deliveries = pairs.filter("is_delivered").select(
        *PAIR_KEYS,
        "code",
        "serial",
        F.to_date("delivery_time").alias("delivered_on"),
        F.isnull("registrations").alias("is_pending"),
    )
    registry_only = pairs.filter(F.isnull("is_delivered")).selectExpr(
        "order_key AS registry_order",
        "logger_key AS registry_logger",
        "code AS registry_code",
        "serial AS registry_serial",
        "to_date(first_included_at) AS included_on",
        "concat_ws(' ', serial, to_date(first_included_at)) AS filing",
    )
    output_dir = output_folder(spark, output)
    registry_only = publish(registry_only, output_dir / "filings")
    candidates = pin(
        _compare_candidates(
            _generate_candidates(deliveries, registry_only, window_days)
        )
    )
    is_pending = F.col("is_pending")
    num_pending, num_decoys = deliveries.agg(
        F.count_if(is_pending), F.count_if(~is_pending)
    ).first()
    match_odds = _estimate_match_odds(candidates, num_pending / max(num_decoys, 1))
    patterns = publish(match_odds, output_dir / "patterns")

    # Normalize over the no-match outcome and all candidates sharing the pending or registry pair.
    scored = pin(
        lookup_join(candidates.filter("is_pending"), patterns, _PATTERN_COLUMNS)
    )
    pending_odds = scored.groupBy(*PAIR_KEYS).agg(
        F.expr("sum(odds * alike) AS pending_odds")
    )
    with_totals = lookup_join(
        lookup_join(scored, pending_odds, PAIR_KEYS),
        _sum_claim_odds(scored),
        _REGISTRY_ENTRY_COLUMNS,
    )
    return with_totals.select(
        *PAIR_KEYS,
        *_REGISTRY_ENTRY_COLUMNS,
        "serial_edits",
        "order_edits",
        "days_apart",
        "alike",
        F.expr("odds / (1 + pending_odds + registry_odds - odds) AS match_probability"),
    )


def _sum_claim_odds(scored: DataFrame) -> DataFrame:
    """Sum candidate odds per registry pair. A shared row gets the highest total among its pairs."""
    is_shared = F.isnull("registry_order")
    odds = F.col("odds")
    entry_odds = scored.groupBy(*_REGISTRY_ENTRY_COLUMNS).agg(
        F.sum("odds").alias("odds")
    )
    filing_odds = entry_odds.groupBy("filing").agg(
        F.sum(F.when(is_shared, odds).otherwise(0)).alias("on_all"),
        F.max(F.when(~is_shared, odds).otherwise(0)).alias("most_on_one"),
    )
    total_odds = F.col("on_all") + F.when(is_shared, F.col("most_on_one")).otherwise(
        odds
    )
    return lookup_join(entry_odds, filing_odds, ["filing"]).select(
        *_REGISTRY_ENTRY_COLUMNS, total_odds.alias("registry_odds")
    )


def _generate_candidates(
    deliveries: DataFrame, registry_only: DataFrame, window_days: int
) -> DataFrame:
    hot = find_hot_values(deliveries, ["code", "serial"])

    def block_by_key(key: str) -> tuple[DataFrame, DataFrame]:
        registry_df = registry_only.withColumn(key, F.col(f"registry_{key}")).filter(
            F.col(key) != ""
        )
        delivery_df = lookup_join(
            deliveries, registry_df.select(key).distinct(), [key], "left_semi", hot
        )
        return pin(delivery_df), registry_df

    delivery_df, registry_df = block_by_key("serial")
    same_order = join_within_one_edit(
        *block_by_key("code"), ["code"], "serial", "registry_serial", hot
    )
    same_serial = join_within_one_edit(
        delivery_df, registry_df, ["serial"], "code", "registry_code", hot
    )
    mistyped = pin(union_all([same_order, same_serial.filter("distance > 0")]))

    # Pre-aggregate so a placeholder serial joins each delivery to one row per day, not per pair.
    is_single_pair = F.count("*") == 1
    filings = registry_df.groupBy(
        "filing", "serial", "registry_serial", "included_on"
    ).agg(
        *(
            F.when(is_single_pair, F.min(name)).alias(name)
            for name in (*_REGISTRY_ENTRY_COLUMNS[:2], "registry_code")
        ),
        F.count("*").alias("alike"),
    )
    date_cols = "delivered_on", "included_on"
    within_window = join_within_days(
        delivery_df, filings, ["serial"], *date_cols, window_days, hot
    )
    mistyped_counts = mistyped.groupBy(*PAIR_KEYS, "filing").agg(
        F.count("*").alias("listed")
    )
    remaining_count = F.col("alike") - F.zeroifnull("listed")
    misfiled = lookup_join(
        within_window, mistyped_counts, [*PAIR_KEYS, "filing"]
    ).withColumn("alike", remaining_count)
    return union_all(
        [mistyped.withColumn("alike", F.lit(1)), misfiled.filter("alike > 0")]
    )


def _timing_band(days: Column) -> Column:
    return sum((days >= start).cast("int") for start in TIMING_BANDS).alias(
        "timing_band"
    )


def _compare_candidates(candidates: DataFrame) -> DataFrame:
    days = F.datediff("included_on", "delivered_on")
    edit_distances = (
        F.least(
            F.levenshtein(key, f"registry_{key}"), F.lit(_UNRELATED_EDIT_DISTANCE)
        ).alias(name)
        for key, name in (("serial", "serial_edits"), ("code", "order_edits"))
    )
    return candidates.select(
        *PAIR_KEYS,
        "is_pending",
        *_REGISTRY_ENTRY_COLUMNS,
        "alike",
        *edit_distances,
        days.alias("days_apart"),
        _timing_band(days),
        (F.col("alike") > 1).alias("is_crowded"),
    )


def _estimate_match_odds(candidates: DataFrame, pending_per_decoy: float) -> DataFrame:
    """Estimate the ``odds`` of a true match for each comparison pattern."""
    is_pending = F.col("is_pending")
    pair_count = F.col("alike")
    counts = candidates.groupBy(*_PATTERN_COLUMNS).agg(
        F.sum(F.when(is_pending, pair_count).otherwise(0)).alias("observed"),
        (F.sum(F.when(~is_pending, pair_count).otherwise(0)) * pending_per_decoy).alias(
            "by_chance"
        ),
    )
    excess_count = F.greatest(F.col("observed") - F.col("by_chance"), F.lit(0.0))
    return counts.withColumn("odds", excess_count / (F.col("by_chance") + _SMOOTHING))
