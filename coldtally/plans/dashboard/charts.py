"""Data series for the dashboard's charts and map."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldtally import defaults
from coldtally.functions.text import (
    alphabetical_sort_keys,
    chart_equipment,
    chart_label,
    trim_whitespace,
)
from coldtally.functions.times import month_label
from coldtally.operators.filters import load_saved_filters
from coldtally.operators.grouping import create_literal_df, unpivot_values
from coldtally.operators.panels import build_panel_series
from coldtally.operators.reconcile import reconcile
from coldtally.operators.windows import SplitWindow
from coldtally.plans.dashboard.records import SLA_LABELS
from coldtally.sources.tables import Source, Tables
from coldtally.storage.paths import publish
from coldtally.storage.scratch import output_folder
from coldtally.vocabulary import NO_CATEGORY, PENDING


def dashboard_panels(
    spark: SparkSession,
    source: Source,
    *,
    filters: DataFrame | None = None,
    deadline_days: int = defaults.DEADLINE_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Compute every chart's series for every filter setting, and write ``<output>/panels``.

    ``filters`` is a table of settings to use instead of the saved ones.
    """
    recon = reconcile(spark, source).for_several_outputs(*SLA_LABELS)
    override_tables = Tables(spark, frames={"dashboard_filters": filters})
    filter_settings = load_saved_filters(
        recon.tables if filters is None else override_tables
    )

    items = recon.sla_items(*SLA_LABELS, deadline_days=deadline_days)
    month_col = {"month": month_label("delivery_time")}
    shipments = recon.labelled(recon.shipments)
    series = build_panel_series(
        shipments.withColumns(month_col), items.withColumns(month_col), filter_settings
    )
    return publish(series, output_folder(spark, output) / "panels")


def category_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count stage rows by status and value for each category field, ranked in chart order."""
    recon = reconcile(spark, source)
    passthrough_cols = (
        "mode_label",
        "thermal_type",
        "state",
        "packaging",
        "thermal_range",
    )
    fields = {
        "equipment": chart_equipment("equipment"),
        "delivered_month": month_label("delivery_time"),
        **{name: name for name in passthrough_cols},
    }
    counts = (
        recon.labelled(recon.shipments)
        .select("status", unpivot_values(fields, "field", "value"))
        .groupBy("status", "field", chart_label("value").alias("label"))
        .agg(F.count("*").alias("total"))
    )
    # Packaging is free text, so one series can have as many labels as there are rows.
    sort_keys = [F.desc("total"), *alphabetical_sort_keys("label")]
    return SplitWindow(counts, ["status", "field"], sort_keys).row_number("position")


def state_map(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each state's pending count, pending rate and share of its region's pending rows."""
    recon = reconcile(spark, source)
    state_codes = recon.tables.settings("state_codes")
    states = create_literal_df(
        spark, [*state_codes, (NO_CATEGORY,) * 2], "state string, macro_region string"
    )
    # Aggregate first so that state codes are normalized once per distinct value, not per row.
    raw_state_counts = (
        recon.with_status(recon.delivered)
        .groupBy("state")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("status") == PENDING).alias("pending"),
        )
    )
    code = F.upper(trim_whitespace("state"))
    state_key = F.when(code.isin([row.state for row in state_codes]), code).otherwise(
        NO_CATEGORY
    )
    counts = raw_state_counts.groupBy(state_key.alias("state")).agg(
        F.sum("rows").alias("delivered_rows"), F.sum("pending").alias("pending_rows")
    )
    region_total = F.sum("pending_rows").over(Window.partitionBy("macro_region"))
    ratios = {
        "pending_rate": F.try_divide("pending_rows", "delivered_rows"),
        "region_share": F.try_divide("pending_rows", region_total),
    }
    return states.join(counts, "state", "left").fillna(0).withColumns(ratios)
