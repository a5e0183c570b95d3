"""Window functions over groups that may be too large for one task."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coldtally.operators.joins import lookup_join
from coldtally.storage.scratch import pin, unpin


class _SliceAggregate(NamedTuple):
    """A per-slice aggregate, and how to combine it over a group's preceding or following slices."""

    per_slice: Column
    combine: Callable[[str], Column]
    from_later: bool = False


def _preceding_row_count() -> _SliceAggregate:
    return _SliceAggregate(F.count("*"), F.sum)


def _count_or_zero(count_col: str) -> Column:
    return F.zeroifnull(count_col).cast("bigint")


def range_partition(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Range-partition the rows into slices of similar size, with the partition id in ``_slice``.

    Ties are broken by input partition id, so duplicate sort keys do not add skew. The range
    boundaries are sampled: materialize the result if more than one query plan will read it.
    """
    return (
        rows.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order, "_origin")
        .select(*rows.columns, F.spark_partition_id().alias("_slice"))
    )


class SplitWindow:
    """A skew-resistant equivalent of ``Window.partitionBy(partition_by).orderBy(order)``.

    Rows are range-partitioned on (``partition_by``, ``order``) into slices of similar size, so a
    large group spans many tasks. Each function is computed per slice and then adjusted with
    aggregates from the group's other slices. The slices are materialized, which keeps them stable
    across readers and after executor loss.
    """

    def __init__(
        self,
        rows: DataFrame,
        partition_by: Sequence[str],
        order: Sequence[Column | str],
    ):
        self._columns = rows.columns
        self._within = list(partition_by) or ["_everything"]
        self._is_grouped = bool(partition_by)
        self._order = list(order)
        sliced = range_partition(rows, *partition_by, *order).sortWithinPartitions(
            *partition_by, *order
        )
        # The lower 33 bits of this id are the row index within the partition.
        sliced = sliced.withColumn(
            "_place", F.monotonically_increasing_id() % 2**33 + 1
        )
        self._sliced = pin(
            sliced if partition_by else sliced.withColumn("_everything", F.lit(True))
        )
        self._has_borders = len(self._sliced.inputFiles()) > 1
        self._local = Window.partitionBy("_slice", *self._within).orderBy(*order)

    @property
    def rows(self) -> DataFrame:
        """The materialized input rows, which callers can reuse to avoid recomputation."""
        return self._sliced.select(*self._columns)

    def release(self) -> None:
        """Release the slices. Call only after all derived DataFrames have been materialized."""
        unpin(self._sliced)

    def row_number(self, name: str) -> DataFrame:
        """Return the rows with a 1-based row number within each group."""
        rows = self._carry(self._sliced, _before=_preceding_row_count())
        return rows.select(*self._columns, self._row_number().alias(name))

    def rank(
        self,
        name: str,
        order_cols: Sequence[str],
        row_number_col: str,
        **subgroup_cols: str,
    ) -> DataFrame:
        """Return the rows with their rank and row number.

        ``order_cols`` names the columns used in the ordering. Rows that tie on them share the
        lowest rank. Each ``name=column`` adds a row number per value of a low-cardinality column.
        """
        # Only rows that tie with the first row of a slice can span a slice boundary.
        tie_keys = [*self._within, *order_cols]
        boundary_keys = F.broadcast(self._sliced.filter("_place = 1").select(tie_keys))
        boundary_rows = lookup_join(self._sliced, boundary_keys, tie_keys, "left_semi")
        rows = self._carry(self._sliced, _before=_preceding_row_count())
        rows = self._carry(
            rows, *order_cols, among=boundary_rows, _tied_before=_preceding_row_count()
        )
        rank_exprs = {
            name: F.rank().over(self._local)
            + _count_or_zero("_before")
            - _count_or_zero("_tied_before"),
            row_number_col: self._row_number(),
        }
        for alias, column in subgroup_cols.items():
            rows = self._carry(rows, column, **{f"_{alias}": _preceding_row_count()})
            subgroup_window = Window.partitionBy(
                "_slice", *self._within, column
            ).orderBy(*self._order)
            rank_exprs[alias] = F.row_number().over(subgroup_window) + _count_or_zero(
                f"_{alias}"
            )
        return rows.select(
            *self._columns, *(expr.alias(n) for n, expr in rank_exprs.items())
        )

    def running_sums(self, **value_cols: str) -> DataFrame:
        """Add a cumulative sum, including the current row, for each ``name=column``."""
        running_window = self._local.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        offsets = {
            f"_{name}": _SliceAggregate(F.sum(column), F.sum)
            for name, column in value_cols.items()
        }
        sums = (
            (F.sum(column).over(running_window) + F.zeroifnull(f"_{name}")).alias(name)
            for name, column in value_cols.items()
        )
        return self._carry(self._sliced, **offsets).select(*self._columns, *sums)

    def with_neighbours(self, row_number_col: str, *value_cols: str) -> DataFrame:
        """Add a row number and the structs ``previous`` (lag) and ``next`` (lead).

        The structs hold the order columns and ``value_cols`` of the adjacent rows, and are null at
        group boundaries. The ordering must consist of ascending column names and have no ties.
        """
        row_struct = F.struct(*self._order, *value_cols)
        rows = self._carry(
            self._sliced,
            _before=_preceding_row_count(),
            _previous=_SliceAggregate(F.max(row_struct), F.max),
            _next=_SliceAggregate(F.min(row_struct), F.min, from_later=True),
        )
        return rows.select(
            *self._columns,
            self._row_number().alias(row_number_col),
            F.coalesce(F.lag(row_struct).over(self._local), "_previous").alias(
                "previous"
            ),
            F.coalesce(F.lead(row_struct).over(self._local), "_next").alias("next"),
        )

    def _row_number(self) -> Column:
        """Build the row number expression. Ungrouped windows use ``_place`` to avoid a shuffle."""
        slice_row_number = (
            F.row_number().over(self._local) if self._is_grouped else F.col("_place")
        )
        return slice_row_number + _count_or_zero("_before")

    def _carry(
        self,
        rows: DataFrame,
        *extra_keys: str,
        among: DataFrame | None = None,
        **aggs: _SliceAggregate,
    ) -> DataFrame:
        """Join aggregates from each group's other slices, also grouping by ``extra_keys``.

        ``among`` restricts the aggregation to a subset of the materialized rows. It must include
        every row that can affect the result.
        """
        if not self._has_borders:
            return rows.withColumns(dict.fromkeys(aggs, F.lit(None)))
        group_keys = [*self._within, *extra_keys]

        def build_window(agg: _SliceAggregate) -> WindowSpec:
            order = F.desc("_slice") if agg.from_later else F.asc("_slice")
            slice_window = Window.partitionBy(*group_keys).orderBy(order)
            return slice_window.rowsBetween(Window.unboundedPreceding, -1)

        cross_slice_aggs = (
            (self._sliced if among is None else among)
            .groupBy("_slice", *group_keys)
            .agg(*(agg.per_slice.alias(name) for name, agg in aggs.items()))
            .withColumns(
                {
                    name: agg.combine(name).over(build_window(agg))
                    for name, agg in aggs.items()
                }
            )
            .dropna(how="all", subset=list(aggs))
        )
        # Safe to broadcast: a boundary splits at most one group, so there are few rows per slice.
        return lookup_join(rows, F.broadcast(cross_slice_aggs), ["_slice", *group_keys])
