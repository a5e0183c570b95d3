"""Backlog aging and trends over time."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldtally import defaults
from coldtally.functions.times import days_between, week_start
from coldtally.operators.grouping import unpivot_values
from coldtally.operators.reconcile import reconcile
from coldtally.sources.tables import Source
from coldtally.vocabulary import PENDING

#: Inclusive lower bound of each age band, in days.
AGE_BANDS = (0, 3, 8, 31, 91)


def backlog_aging(
    spark: SparkSession, source: Source, *, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Summarize pending loggers by site, equipment and age band."""
    recon = reconcile(spark, source)
    age = F.col("age")
    band = F.when(age.isNull(), "undated").when(age < 0, "future")
    for start, end in zip(AGE_BANDS, AGE_BANDS[1:]):
        band = band.when(age < end, f"{start}-{end - 1}")
    return (
        recon.labelled(recon.pending, "equipment")
        .withColumn("age", days_between("delivery_time", F.lit(as_of.date())))
        .groupBy(
            "site_id",
            "equipment",
            band.otherwise(f"{AGE_BANDS[-1]}+").alias("age_band"),
        )
        .agg(
            F.count("*").alias("loggers"),
            F.count_distinct("order_key").alias("orders"),
            F.max("age").alias("max_age"),
        )
    )


def backlog_daily(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = defaults.HISTORY_START,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Compute the end-of-day backlog for every day before ``as_of``.

    A pair opens on delivery and closes on its first registration. The backlog is a running sum of
    these events, which avoids exploding each pair into one row per open day.
    """
    start_date = F.lit(first_day)
    end_date = F.lit(as_of.date() - timedelta(days=1))
    opened_on = F.to_date("delivery_time")
    closed_on = F.when(
        F.isnotnull("registrations"),
        F.greatest(opened_on, F.to_date("first_included_at")),
    )
    events = (
        reconcile(spark, source)
        .pairs("equipment")
        .filter(F.isnotnull("delivery_time"))
        .select(
            "equipment",
            unpivot_values({"opened": opened_on, "closed": closed_on}, "event", "day"),
        )
        .filter(F.isnotnull("day"))
        .groupBy("equipment", "day")
        .agg(
            *(
                F.count_if(F.col("event") == name).alias(name)
                for name in ("opened", "closed")
            )
        )
    )
    # The collected map stays small: at most one entry per calendar day for each equipment.
    counts = F.struct("opened", "closed")
    by_day = F.map_from_entries(F.collect_list(F.struct("day", counts))).alias("by_day")
    days = F.array_union(F.map_keys("by_day"), F.sequence(start_date, end_date))
    running_window = Window.partitionBy("equipment").orderBy("day")
    return (
        events.groupBy("equipment")
        .agg(by_day)
        .withColumn("day", F.explode(days))
        .withColumn("counts", F.try_element_at("by_day", F.col("day")))
        .select("equipment", "day", "counts.*")
        .fillna(0)
        .withColumn(
            "backlog", F.sum(F.col("opened") - F.col("closed")).over(running_window)
        )
        .filter(F.col("day").between(start_date, end_date))
    )


def site_pending_spikes(
    spark: SparkSession, source: Source, *, min_deliveries: int = 10
) -> DataFrame:
    """Find the weeks in which a site's rate of unregistered deliveries spiked.

    A week is flagged if its pending rate is at least 50% and at least twice the rate across the
    site's other weeks.
    """
    recon = reconcile(spark, source)
    weekly_counts = (
        recon.with_status(recon.delivered.filter(F.isnotnull("delivered_at")))
        .groupBy("site_id", week_start("delivery_time").alias("week"))
        .agg(
            F.count("*").alias("delivered_rows"),
            F.count_if(F.col("status") == PENDING).alias("pending_rows"),
        )
    )
    site_window = Window.partitionBy("site_id")
    delivered = F.col("delivered_rows")
    pending = F.col("pending_rows")
    baseline_cols = {
        "other_delivered": F.sum(delivered).over(site_window) - delivered,
        "other_pending": F.sum(pending).over(site_window) - pending,
    }
    # Compare the rates by cross-multiplying, using decimals wide enough to avoid overflow.
    is_rate_doubled = F.expr(
        "CAST(pending_rows AS decimal(18)) * CAST(other_delivered AS decimal(18))"
        " >= CAST(2 * other_pending AS decimal(18)) * CAST(delivered_rows AS decimal(18))"
    )
    return (
        weekly_counts.withColumns(baseline_cols)
        .filter((delivered >= min_deliveries) & (2 * pending >= delivered))
        .filter((F.col("other_delivered") > 0) & is_rate_doubled)
        .select(
            *weekly_counts.columns,
            (pending / delivered).alias("pending_rate"),
            (F.col("other_pending") / F.col("other_delivered")).alias("usual_rate"),
        )
    )
