"""Daily delivery volume forecast per state."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtally import defaults
from coldtally.functions.times import days_between, timestamp_ntz_literal
from coldtally.models.artifacts import report_quality
from coldtally.sources.tables import Source, Tables
from coldtally.storage.scratch import output_folder, pin

#: Half-life of the exponential decay used to weight historical weeks.
HALF_LIFE_WEEKS = 6

#: Number of trailing weeks of history used to set the forecast level.
RECENT_WEEKS = 4


def delivery_volume_forecast(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = defaults.FORECAST_FROM,
    weeks: int = 4,
    output: str | None = None,
) -> DataFrame:
    """Return forecast and actual daily deliveries per state for ``weeks`` weeks from ``first_day``.

    The forecast is the state's median for that weekday, which is robust to one-off bulk orders,
    scaled by the nationwide ratio of recent to historical volume. The history covers every earlier
    week with deliveries, weighted by recency. ``baseline`` repeats the last week.
    """
    tables = Tables.of(spark, source)
    delivered_at = F.col("delivered_at")
    forecast_end = timestamp_ntz_literal(first_day + timedelta(weeks=weeks))
    daily_counts = pin(
        tables["shipment_stage"]
        .filter(F.col("is_delivered") & (delivered_at < forecast_end))
        .groupBy("state", days_between(F.lit(first_day), delivered_at).alias("offset"))
        .agg(F.count("*").alias("actual"))
    )
    states = F.lit([row.state for row in tables.settings("state_codes")]).cast(
        "array<string>"
    )
    calendar = pin(
        daily_counts.select(F.floor(F.col("offset") / 7).alias("week"))
        .union(spark.range(-RECENT_WEEKS, weeks))
        .distinct()
        .withColumn("state", F.explode(states))
        .withColumn("weekday", F.explode(F.lit(list(range(7)))))
        .withColumn("offset", F.expr("int(7 * week + weekday)"))
        .join(daily_counts, ["state", "offset"], "left")
        .fillna(0)
    )
    history = calendar.filter("week < 0")
    weekday_forecast = history.groupBy("state", "weekday").agg(
        F.max_by("actual", "week").alias("baseline"),
        (_weighted_median("actual") * _compute_growth_factor(history)).alias(
            "forecast"
        ),
    )
    day = F.date_add(F.lit(first_day), F.col("offset")).alias("day")
    forecast = (
        calendar.filter("week >= 0")
        .join(weekday_forecast, ["state", "weekday"])
        .select("state", day, "actual", "baseline", "forecast")
    )

    def sum_absolute_error(prediction_col: str) -> Column:
        return F.sum(F.abs(F.col(prediction_col) - F.col("actual"))).alias(
            f"{prediction_col}_error"
        )

    errors = map(sum_absolute_error, ("forecast", "baseline"))
    metrics = forecast.agg(F.sum("actual").alias("deliveries"), *errors)
    report_quality(metrics, output_folder(spark, output))
    return forecast


def _weighted_median(value_col: str) -> Column:
    weight = F.floor(1000 * F.pow(2, F.col("week") / HALF_LIFE_WEEKS)) + 1
    return F.percentile(value_col, 0.5, weight)


def _compute_growth_factor(history: DataFrame) -> float:
    """Divide the median recent weekly total by the overall weighted median, across all states."""
    recent_total = F.when(F.col("week") >= -RECENT_WEEKS, F.col("total"))
    weekly_totals = history.groupBy("week").agg(F.sum("actual").alias("total"))
    growth = weekly_totals.agg(
        F.try_divide(F.median(recent_total), _weighted_median("total"))
    ).first()[0]
    return 1.0 if growth is None else growth
