"""Data quality checks, deduplication and overused key detection for the shipment stage."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtally import defaults
from coldtally.functions.labels import RULE_INPUTS, normalize_rule_input
from coldtally.functions.text import prevent_inlining, has_pair, or_empty
from coldtally.functions.times import timestamp_ntz_literal
from coldtally.operators.grouping import unpivot_values
from coldtally.operators.joins import lookup_join
from coldtally.operators.reconcile import MAIN_ROW_ORDER, reconcile
from coldtally.operators.tasks import run_concurrently
from coldtally.sources.schemas import STAGE_COLUMNS
from coldtally.sources.tables import Source
from coldtally.storage.paths import publish, replacing
from coldtally.storage.scratch import output_folder
from coldtally.vocabulary import PAIR_KEYS

_RAW_KEY_COLUMNS = ["order_code", "logger"]
_ATTRIBUTES = [name for name in STAGE_COLUMNS if name not in _RAW_KEY_COLUMNS]

#: Number of intermediate groups that per-partition sketches are merged into before the final merge.
_MERGE_GROUPS = 256


def stage_quality_profile(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = defaults.AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Count faults by site and type, and write the failing rows to ``<output>/faulty_rows``."""
    recon = reconcile(spark, source)
    valid_states = [row.state for row in recon.tables.settings("state_codes")]
    pair_counts = (
        recon.stage.filter(has_pair())
        .groupBy(*PAIR_KEYS)
        .agg(F.count("*").alias("copies"))
    )
    rows = recon.labelled(
        lookup_join(
            recon.stage, pair_counts.filter("copies > 1"), PAIR_KEYS, hot=recon.hot_keys
        )
    )
    faults = F.concat_ws(
        ",",
        *(
            F.when(condition, name)
            for name, condition in _fault_conditions(valid_states, as_of).items()
        ),
    )
    checked_rows = rows.select(*STAGE_COLUMNS, prevent_inlining(faults).alias("faults"))
    faulty_rows = checked_rows.filter("faults != ''").withColumn(
        "faults", F.split("faults", ",")
    )
    stored_rows = publish(faulty_rows, output_folder(spark, output) / "faulty_rows")
    return (
        stored_rows.select("site_id", F.explode("faults").alias("fault"))
        .groupBy("site_id", "fault")
        .agg(F.count("*").alias("faulty_rows"))
        .join(recon.stage.groupBy("site_id").count(), "site_id")
        .withColumn("share", F.col("faulty_rows") / F.col("count"))
        .drop("count")
    )


def _fault_conditions(valid_states: list[str], as_of: datetime) -> dict[str, Column]:
    is_delivered = F.col("is_delivered")
    delivery_time = F.col("delivery_time")
    return {
        "blank_order": F.isnull("order_key"),
        "blank_logger": F.isnull("logger_key"),
        "padded_key": F.expr("order_code != order_key OR logger != logger_key"),
        "unknown_state": F.isnull("state") | ~F.col("state").isin(valid_states),
        "unknown_mode": F.col("mode_label") == "",
        "unknown_thermal": F.col("thermal_type") == "",
        "no_collection": F.isnull("collected_at"),
        "no_delivery_time": is_delivered & F.isnull("delivered_at"),
        "transit_with_time": ~is_delivered & F.isnotnull("delivered_at"),
        "delivered_before_collected": delivery_time < F.col("collected_at"),
        "future_delivery": delivery_time >= timestamp_ntz_literal(as_of),
        "repeated_pair": F.isnotnull("copies"),
    }


def stage_deduplicate(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Deduplicate the stage to each pair's main row, with its row and distinct variant counts.

    Writes the ``pairs`` and ``without_pair`` tables to ``<output>/deduplicated``.
    """
    stage = reconcile(spark, source).stage
    pairs = (
        stage.filter(has_pair())
        .groupBy(*PAIR_KEYS, *_ATTRIBUTES)
        .agg(
            F.count("*").alias("copies"),
            F.max(F.struct(*_RAW_KEY_COLUMNS)).alias("spelling"),
        )
        .select("*", "spelling.*")
        .groupBy(*PAIR_KEYS)
        .agg(
            F.max(F.struct(*MAIN_ROW_ORDER)).alias("main"),
            F.sum("copies").alias("copies"),
            F.count("*").alias("variants"),
        )
        .select(
            *PAIR_KEYS, *(f"main.{name}" for name in _ATTRIBUTES), "copies", "variants"
        )
    )
    tables = {
        "pairs": pairs,
        "without_pair": stage.filter(~has_pair()).select(STAGE_COLUMNS),
    }
    target = output_folder(spark, output) / "deduplicated"
    with replacing(target) as temp_dir:
        run_concurrently(
            spark,
            (partial((temp_dir / name).store, rows) for name, rows in tables.items()),
        )
    return spark.read.schema(pairs.schema).parquet((target / "pairs").path)


def classify_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return the matching rule and label for each raw value, including values with no match."""
    recon = reconcile(spark, source)
    raw_inputs = {kind: or_empty(name) for kind, name in RULE_INPUTS.items()}

    def dispatch_by_kind(build_expr: Callable[[str, str], Column]) -> Column:
        kind = F.col("rule_kind")
        return F.coalesce(
            *(F.when(kind == name, build_expr(name, "text")) for name in raw_inputs)
        )

    return (
        recon.stage.select(unpivot_values(raw_inputs, "rule_kind", "raw_value"))
        .groupBy("rule_kind", "raw_value")
        .count()
        .withColumn("text", normalize_rule_input("raw_value"))
        .select(
            "rule_kind",
            "raw_value",
            dispatch_by_kind(recon.rules.rule_id).alias("rule_id"),
            dispatch_by_kind(recon.rules.label).alias("label"),
            F.col("count").alias("stage_rows"),
        )
    )


def overused_keys(
    spark: SparkSession, source: Source, *, one_in: int = 2_000
) -> DataFrame:
    """Find catch-all order codes and placeholder serials: keys on more than ``1 / one_in`` of rows.

    A frequent-items sketch finds them in one scan without shuffling by key. It never undercounts,
    and it overcounts by less than half of the threshold.
    """
    keys = {"order": or_empty("order_key"), "logger": or_empty("logger_key")}
    # The error of a sketch with m counters is at most 3.5 / m of the row count.
    num_counters, top_k = 8 * one_in, 2 * one_in
    return (
        reconcile(spark, source)
        .stage.select(unpivot_values(keys, "field", "key"))
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("field", "merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(key, {num_counters}) sketch"),
            F.count("*").alias("n"),
        )
        .groupBy("field")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) sketch"),
            F.sum("n").alias("n"),
        )
        .select(
            "field", "n", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
        )
        .filter(F.col("count") * one_in > F.col("n"))
        .select(
            "field",
            F.col("item").alias("key_value"),
            F.col("count").alias("rows_estimate"),
        )
    )
