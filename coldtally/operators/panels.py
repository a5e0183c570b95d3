"""Build the dashboard's chart series from live rows or snapshot records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldtally.functions.text import (
    alphabetical_sort_keys,
    chart_equipment,
    chart_label,
)
from coldtally.operators.filters import DashboardFilter, filter_sla, filter_stage
from coldtally.operators.grouping import unpivot_values
from coldtally.operators.joins import union_all
from coldtally.vocabulary import ARES_TYPES, IN_TRANSIT, PENDING

_SLA_PANEL = "sla_month"


def build_panel_series(
    shipments_df: DataFrame,
    items_df: DataFrame,
    filters: Sequence[DashboardFilter],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per ``by`` group, filter, panel and label, with its chart ``position``.

    Expects labelled stage rows with their status, and SLA items. Both need a delivery ``month``.
    """
    keys = [*by, "filter_id"]
    open_df = shipments_df.filter(F.col("status").isin(PENDING, IN_TRANSIT))
    ares_df = items_df.filter(F.col("equipment").isin(ARES_TYPES))
    stage_series_df = _build_stage_series(filter_stage(open_df, filters), keys)
    series_df = union_all(
        [stage_series_df, _build_sla_series(filter_sla(ares_df, filters), keys)]
    )
    sort_total = F.when(F.col("panel") != _SLA_PANEL, F.col("total"))
    panel_window = Window.partitionBy(*keys, "panel").orderBy(
        sort_total.desc(), *alphabetical_sort_keys("label")
    )
    return series_df.withColumn(
        "position", F.row_number().over(panel_window).cast("bigint")
    )


def _build_stage_series(stage_df: DataFrame, keys: list[str]) -> DataFrame:
    """Pre-aggregate row counts per category combination, then sum them per panel and label."""

    def label_for_status(status: str, value: Column | str) -> Column:
        return F.when(F.col("status") == status, chart_label(value))

    panels = {
        "pending_equipment": label_for_status(PENDING, chart_equipment("equipment")),
        "pending_month": label_for_status(PENDING, "month"),
        "pending_thermal": label_for_status(PENDING, "thermal_type"),
        "pending_state": label_for_status(PENDING, "state"),
        "transit_equipment": label_for_status(IN_TRANSIT, chart_equipment("equipment")),
    }
    return (
        stage_df.groupBy(*keys, "status", "equipment", "month", "thermal_type", "state")
        .count()
        .select(*keys, "count", unpivot_values(panels, "panel"))
        .filter(F.isnotnull("label"))
        .groupBy(*keys, "panel", "label")
        .agg(F.sum("count").alias("total"))
    )


def _build_sla_series(items_df: DataFrame, keys: list[str]) -> DataFrame:
    return (
        items_df.groupBy(
            *keys, F.lit(_SLA_PANEL).alias("panel"), chart_label("month").alias("label")
        )
        .agg(F.count("*").alias("total"), F.count_if("on_time").alias("on_time"))
        .withColumn("late", F.col("total") - F.col("on_time"))
    )
