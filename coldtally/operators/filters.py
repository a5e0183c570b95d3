"""Saved dashboard filters, applied as predicates to stage rows and SLA items."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtally.functions.text import WHITE_SPACE, or_empty
from coldtally.operators.grouping import explode_matches
from coldtally.operators.joins import union_all
from coldtally.sources.tables import Tables
from coldtally.vocabulary import ALL_CATEGORIES, PAIR_KEYS

#: Maximum filters evaluated per scan; more would make the generated code too large to compile.
FILTERS_PER_SCAN = 64


@dataclass(frozen=True)
class DashboardFilter:
    """A saved dashboard filter. None, ``Todos`` or a blank search disables that condition."""

    filter_id: int
    date_start: date | None = None
    date_end: date | None = None
    status: str | None = None
    mode_label: str | None = None
    equipment: str | None = None
    thermal_type: str | None = None
    state: str | None = None
    search_text: str | None = None

    def for_stage(self) -> Column:
        return self._condition(
            "status", "mode_label", "equipment", "thermal_type", "state"
        )

    def for_sla(self) -> Column:
        """Build the predicate for SLA items, ignoring status, thermal type and state."""
        return self._condition("mode_label", "equipment")

    def _condition(self, *category_cols: str) -> Column:
        filter_date = F.col("filter_date")
        selected = {name: getattr(self, name) for name in category_cols}
        predicates = [
            F.col(name) == v
            for name, v in selected.items()
            if v not in (None, ALL_CATEGORIES)
        ]
        # A null date is treated as earlier than any other date.
        if self.date_start:
            predicates.append(filter_date >= self.date_start)
        if self.date_end:
            predicates.append(filter_date.isNull() | (filter_date <= self.date_end))
        if search := (self.search_text or "").strip(WHITE_SPACE):
            predicates.append(F.col("_searched").contains(F.upper(F.lit(search))))
        return reduce(Column.__and__, predicates, F.lit(True))


def load_saved_filters(tables: Tables) -> list[DashboardFilter]:
    """Load the saved filters from the ``dashboard_filters`` table."""
    return [
        DashboardFilter(**row.asDict()) for row in tables.settings("dashboard_filters")
    ]


def filter_stage(shipments: DataFrame, filters: Sequence[DashboardFilter]) -> DataFrame:
    """Return each labelled stage row once per matching ``filter_id``.

    ``filter_date`` is the date filtered on: the delivery date, falling back to the collection date.
    """
    filter_date = F.to_date(F.coalesce("delivery_time", "collected_at"))
    return _apply_filters(
        shipments,
        filter_date,
        ["order_code", "logger"],
        filters,
        DashboardFilter.for_stage,
    )


def filter_sla(items: DataFrame, filters: Sequence[DashboardFilter]) -> DataFrame:
    """Return SLA items once per matching ``filter_id``; ``filter_date`` is the delivery date."""
    filter_date = F.to_date("delivery_time")
    return _apply_filters(
        items, filter_date, [*PAIR_KEYS, "client"], filters, DashboardFilter.for_sla
    )


def _apply_filters(
    df: DataFrame,
    filter_date: Column,
    search_cols: Sequence[str],
    filters: Sequence[DashboardFilter],
    build_predicate: Callable[[DashboardFilter], Column],
) -> DataFrame:
    """Evaluate the filters as column expressions, with one scan per batch and no join."""
    searchable_text = F.upper(F.concat_ws(" ", *map(or_empty, search_cols)))
    df = df.withColumns({"filter_date": filter_date, "_searched": searchable_text})
    batches = [
        filters[i : i + FILTERS_PER_SCAN]
        for i in range(0, len(filters), FILTERS_PER_SCAN)
    ]
    scans = [
        {spec.filter_id: build_predicate(spec) for spec in batch} for batch in batches
    ]
    matched = union_all(
        explode_matches(df, "filter_id", scan) for scan in scans or [{}]
    )
    return matched.withColumn("filter_id", F.col("filter_id").cast("bigint")).drop(
        "_searched"
    )
