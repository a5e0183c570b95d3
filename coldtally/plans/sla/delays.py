"""The distribution of the delay from delivery to registration."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldtally import defaults
from coldtally.functions.times import (
    days_between,
    hours_between,
    month_label,
    timestamp_ntz_literal,
    weekdays_between,
)
from coldtally.operators.grouping import unpivot_values, percentage
from coldtally.operators.reconcile import reconcile
from coldtally.sources.tables import Source

_PERCENTILES = (50, 90, 99)

#: Accuracy for ``percentile_approx``; the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def sla_deadline_sensitivity(
    spark: SparkSession, source: Source, *, longest_deadline: int = 10
) -> DataFrame:
    """Compute the on-time rate for a range of deadlines, in both calendar days and weekdays."""
    weekday_delay = F.greatest(
        weekdays_between("delivery_time", "included_at"), F.lit(0)
    )
    delay_cols = {
        "calendar": "days",
        "weekdays": F.when(F.isnotnull("days"), weekday_delay.cast("int")),
    }
    on_time_count = F.when(
        F.col("delay") <= F.col("deadline"), F.col("count")
    ).otherwise(0)
    # Evaluate deadlines against the delay histogram to avoid exploding every item.
    return (
        reconcile(spark, source)
        .sla_items("equipment")
        .select("equipment", unpivot_values(delay_cols, "clock", "delay"))
        .groupBy("equipment", "clock", "delay")
        .count()
        .withColumn(
            "deadline", F.explode(F.sequence(F.lit(0), F.lit(longest_deadline)))
        )
        .groupBy("equipment", "clock", "deadline")
        .agg(F.sum("count").alias("total"), F.sum(on_time_count).alias("on_time"))
        .withColumn("on_time_pct", percentage("on_time", "total"))
    )


def registration_survival(
    spark: SparkSession, source: Source, *, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Estimate the share of loggers still unregistered each day after delivery (Kaplan-Meier).

    Pending loggers are right-censored at the last observed day. Excluding them
    would make registration look faster than it is.
    """
    pairs_df = reconcile(spark, source).pairs("equipment")
    is_registered = F.isnotnull("first_included_at")
    last_observed_day = F.lit((as_of - timedelta(microseconds=1)).date())
    end_date = F.coalesce(F.to_date("first_included_at"), last_observed_day)
    daily_counts_df = (
        pairs_df.filter(F.col("delivery_time") < timestamp_ntz_literal(as_of))
        .filter(is_registered | F.isnull("registrations"))
        .groupBy(
            "equipment",
            F.greatest(days_between("delivery_time", end_date), F.lit(0)).alias("day"),
        )
        .agg(
            F.count("*").alias("leaving"), F.count_if(is_registered).alias("registered")
        )
    )
    equipment_window = Window.partitionBy("equipment")
    survival = F.product(1 - F.col("registered") / F.col("at_risk")).over(
        equipment_window.orderBy("day")
    )
    return (
        daily_counts_df.withColumn(
            "at_risk", F.sum("leaving").over(equipment_window.orderBy(F.desc("day")))
        )
        .filter(F.col("registered") > 0)
        .select(
            "equipment", "day", "at_risk", "registered", survival.alias("still_pending")
        )
    )


def delay_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 delay in hours, per equipment and delivery month."""
    delay = hours_between("delivery_time", "included_at")
    quantiles = F.percentile_approx(
        delay, [p / 100 for p in _PERCENTILES], _QUANTILE_ACCURACY
    )
    return (
        reconcile(spark, source)
        .sla_items("equipment")
        .filter(F.isnotnull("days"))
        .groupBy("equipment", month_label("delivery_time").alias("delivered_month"))
        .agg(F.count("*").alias("items"), quantiles.alias("hours"))
        .withColumns(
            {f"p{p}_hours": F.col("hours")[i] for i, p in enumerate(_PERCENTILES)}
        )
        .drop("hours")
    )
