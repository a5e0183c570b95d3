"""Estimate the number of distinct loggers in use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtally.functions.sketches import distinct_sketch, estimate_distinct_count
from coldtally.operators.reconcile import reconcile
from coldtally.sources.tables import Source
from coldtally.storage.paths import publish
from coldtally.storage.scratch import output_folder


def rolling_fleet_size(
    spark: SparkSession,
    source: Source,
    *,
    window_days: int = 30,
    output: str | None = None
) -> DataFrame:
    """Estimate the distinct loggers in use over each trailing window from stored daily sketches.

    Writes the sketches to ``<output>/daily_fleet``. Pass them to ``estimate_rolling_distinct`` to
    compute other window sizes without rescanning the stage.
    """
    recon = reconcile(spark, source)
    daily_sketches = (
        recon.labelled(recon.stage, "equipment")
        .dropna(subset=["logger_key", "collected_at"])
        .groupBy("equipment", F.to_date("collected_at").alias("day"))
        .agg(
            F.count("*").alias("stage_rows"),
            distinct_sketch("logger_key").alias("loggers"),
        )
    )
    stored_sketches = publish(
        daily_sketches, output_folder(spark, output) / "daily_fleet"
    )
    return estimate_rolling_distinct(stored_sketches, window_days)


def estimate_rolling_distinct(daily_sketches: DataFrame, window_days: int) -> DataFrame:
    """Estimate distinct loggers per equipment type and day by merging the window's sketches."""
    day_offset = F.col("age")
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy("equipment", F.date_add("day", day_offset).alias("day"))
        .agg(
            F.sum(F.when(day_offset == 0, F.col("stage_rows"))).alias("stage_rows"),
            estimate_distinct_count("loggers").alias("fleet_estimate"),
        )
        .filter(F.isnotnull("stage_rows"))
    )
