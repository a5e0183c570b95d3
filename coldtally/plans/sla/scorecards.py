"""SLA performance by client and by site."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldtally import defaults
from coldtally.functions.text import normalize_key, chart_label
from coldtally.functions.times import days_between, week_start
from coldtally.operators.grouping import percentage
from coldtally.operators.joins import lookup_join
from coldtally.operators.reconcile import Reconciliation, reconcile
from coldtally.plans.sla.measures import item_counts
from coldtally.sources.tables import Source
from coldtally.storage.scratch import pin
from coldtally.vocabulary import PAIR_KEYS

_ROLLING_WEEKS = 4


def client_scorecard(
    spark: SparkSession, source: Source, *, deadline_days: int = defaults.DEADLINE_DAYS
) -> DataFrame:
    """Return one row per client with its order count, pending logger count and SLA metrics.

    An order code with multiple registry IDs is attributed to the client of the lowest order ID.
    """
    recon = reconcile(spark, source)
    owner = F.min_by("client", "fk_order").alias("owner")
    owners_df = recon.registry.orders.groupBy("order_key").agg(owner)
    is_first_in_order = (
        F.row_number().over(Window.partitionBy("order_key").orderBy("days")) == 1
    )
    histogram_df = (
        _delays_by_order(recon)
        .join(owners_df, "order_key", "left")
        .join(recon.registry.excluded_orders, "order_key", "left")
        .withColumn("is_first", is_first_in_order)
        .groupBy(chart_label(normalize_key("owner")).alias("client"), "days")
        .agg(
            F.count_if("is_first").alias("orders"),
            F.sum("delivered_pairs").alias("delivered_pairs"),
            F.sum("pending_pairs").alias("pending_pairs"),
            F.sum(F.when(F.isnull("listed"), F.col("items")).otherwise(0)).alias(
                "sla_items"
            ),
        )
    )

    window = Window.partitionBy("client")
    days = F.col("days")
    item_count = F.col("sla_items")
    dated_count = F.sum(F.when(days.isNotNull(), item_count))
    median_offset = F.when(
        item_count > 0,
        2 * dated_count.over(window.orderBy("days")) - dated_count.over(window),
    )
    median_low, median_high = (
        F.min(F.when(F.col("past_half") >= n, days)) for n in (0, 1)
    )
    return (
        histogram_df.withColumn("past_half", median_offset)
        .groupBy("client")
        .agg(
            *(F.sum(name).alias(name) for name in histogram_df.columns[2:]),
            F.sum(F.when(days <= deadline_days, item_count).otherwise(0)).alias(
                "on_time"
            ),
            ((median_low + median_high) / 2).alias("middle"),
        )
        .withColumn("on_time_pct", percentage("on_time", "sla_items"))
        .withColumn("median_days", F.col("middle"))
        .drop("middle")
    )


def _delays_by_order(recon: Reconciliation) -> DataFrame:
    """Count delivered pairs and their ``items`` by order and registration delay in ``days``.

    Pre-aggregating bounds the rows per order or client by the number of distinct delays, while
    still allowing an exact median. A pair registered on multiple days is counted only once.
    """
    day = F.to_date("included_at").alias("day")
    daily_counts_df = recon.registry.registrations.groupBy(*PAIR_KEYS, day).count()
    is_first_in_pair = (
        F.row_number().over(Window.partitionBy(*PAIR_KEYS).orderBy("day")) == 1
    )
    return (
        recon.main_rows()
        .filter("is_delivered")
        .join(
            daily_counts_df.withColumn("is_first", is_first_in_pair), PAIR_KEYS, "left"
        )
        .groupBy("order_key", days_between("delivery_time", "day").alias("days"))
        .agg(
            F.count_if(F.isnull("count") | F.col("is_first")).alias("delivered_pairs"),
            F.count_if(F.isnull("count")).alias("pending_pairs"),
            F.sum(F.zeroifnull("count")).alias("items"),
        )
    )


def site_weekly_output(
    spark: SparkSession, source: Source, *, deadline_days: int = defaults.DEADLINE_DAYS
) -> DataFrame:
    """Compute each site's weekly registration count, rolling four-week on-time rate and rank."""
    weekly_df = pin(
        reconcile(spark, source)
        .sla_items("site_id", deadline_days=deadline_days)
        .filter(F.isnotnull("included_at"))
        .groupBy("site_id", week_start("included_at").alias("week"))
        .agg(*item_counts("items"))
    )

    # Rank distinct on-time counts instead of sites: each week has far fewer of them.
    rank_window = Window.partitionBy("week").orderBy(F.desc("on_time"))
    rank = F.sum("count").over(rank_window) - F.col("count") + 1
    ranks_df = (
        weekly_df.groupBy("week", "on_time")
        .count()
        .withColumn("week_rank", rank)
        .drop("count")
    )

    def rolling_sum(col_name: str, start_weeks_ago: int, end_weeks_ago: int) -> Column:
        site_window = Window.partitionBy("site_id").orderBy(F.unix_date("week"))
        return F.zeroifnull(
            F.sum(col_name).over(
                site_window.rangeBetween(-7 * start_weeks_ago, -7 * end_weeks_ago)
            )
        )

    lookback_weeks = _ROLLING_WEEKS - 1
    trend_cols = {
        "items_change": F.col("items") - rolling_sum("items", 1, 1),
        "rolling_rate": rolling_sum("on_time", lookback_weeks, 0)
        / rolling_sum("items", lookback_weeks, 0),
    }
    return lookup_join(weekly_df.withColumns(trend_cols), ranks_df, ["week", "on_time"])
