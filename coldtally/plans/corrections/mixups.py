"""Find groups of orders whose loggers were registered under each other's orders.

Orders are bucketed into *cells* by logger, day and type: pending, or registry-only (registered
but not shipped). Two cells of the same logger form a *cell pair* if their types differ and their
days fall within the time window. Each pair implies an edge between every order in one cell and
every order in the other. Placeholder serials produce very large cells, so the full edge list is
never materialized.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtally.operators.graph import symmetrize_edges, connected_components
from coldtally.operators.grouping import max_row_per_key
from coldtally.operators.joins import join_within_days, lookup_join, union_all
from coldtally.operators.reconcile import reconcile
from coldtally.operators.skew import HotValues, find_hot_values
from coldtally.operators.tasks import run_concurrently
from coldtally.plans.corrections.misfiling import WINDOW_DAYS
from coldtally.plans.corrections.unmatched import UnmatchedPairs
from coldtally.sources.tables import Source
from coldtally.storage.scratch import pin

#: A cell pair is dense if both cells have more orders than this. Its edges are only counted.
CROWD = 8

_CIRCLE_PAIR_COLUMNS = ["circle", "other_circle"]


def mixup_groups(
    spark: SparkSession, source: Source, *, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Group orders that are connected by misfiled loggers and must be corrected together."""
    members = pin(_build_cell_members(UnmatchedPairs(reconcile(spark, source))))
    cell_pairs = pin(_find_cell_pairs(members, window_days))
    hot = find_hot_values(members, ["cell"], "node")

    # Linking each order to one order per paired cell gives the same components as the full graph.
    edges = _join_on_cell(members, cell_pairs, hot).selectExpr(
        "node", "met_first AS other"
    )
    components, neighbour_counts = run_concurrently(
        spark,
        [
            lambda: connected_components(edges),
            lambda: pin(_count_neighbours(members, cell_pairs, hot)),
        ],
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_key"), F.count("*").alias("group_size")
    )
    hot_components = find_hot_values(components, ["component"], "node")
    grouped = lookup_join(
        components, pin(groups), ["component"], hot=hot_components
    ).drop("component")
    return grouped.join(neighbour_counts, "node").withColumnRenamed("node", "order_key")


def _join_on_cell(
    rows: DataFrame, lookup: DataFrame, hot: HotValues, how: str = "inner"
) -> DataFrame:
    return lookup_join(rows, lookup, ["cell"], how, hot)


def _build_cell_members(unmatched: UnmatchedPairs) -> DataFrame:
    """Map each order (``node``) to every ``cell`` it belongs to."""

    def assign_cells(rows: DataFrame, is_pending: bool, time_col: str) -> DataFrame:
        cell_keys = [F.lit(is_pending), F.to_date(time_col), "logger_key"]
        members = rows.filter(F.isnotnull(time_col)).select(
            "order_key", F.concat_ws(" ", *cell_keys), *cell_keys
        )
        return members.toDF("node", "cell", "is_pending", "day", "logger")

    registered = assign_cells(
        unmatched.registry_only_registrations(), False, "included_at"
    ).distinct()
    return assign_cells(unmatched.pending, True, "delivery_time").union(registered)


def _find_cell_pairs(members: DataFrame, window_days: int) -> DataFrame:
    """Return each ``cell`` and paired cell (``met``), with both sizes and the latter's first order."""
    cells = members.groupBy("is_pending", "logger", "day", "cell").agg(
        F.count("*").alias("size"), F.min("node").alias("first")
    )

    def select_cells(alias: str, condition: str) -> DataFrame:
        return cells.filter(condition).selectExpr(
            "logger", f"struct(cell, day, size, first) {alias}"
        )

    def build_directed_pair(src: str, dst: str) -> Column:
        dst_fields = f"{dst}.cell met, {dst}.size met_size, {dst}.first met_first"
        return F.expr(f"struct({src}.cell cell, {src}.size size, {dst_fields})")

    pending = select_cells("pending", "is_pending")
    registered = select_cells("filed", "NOT is_pending")
    matched = join_within_days(
        pending, registered, ["logger"], "pending.day", "filed.day", window_days
    )
    return matched.select(
        F.inline(
            F.array(
                build_directed_pair("pending", "filed"),
                build_directed_pair("filed", "pending"),
            )
        ),
        (F.least("pending.size", "filed.size") > CROWD).alias("crowded"),
    )


def _count_neighbours(
    members: DataFrame, cell_pairs: DataFrame, hot: HotValues
) -> DataFrame:
    """Return the exact number of distinct neighbours of each order.

    Edges of sparse cell pairs are materialized, with a row count linear in the number of members.
    For dense (``crowded``) pairs, orders with the same set of dense cells form an equivalence class
    (``circle``). They share their neighbours in those pairs, which are counted once per class.
    """
    sparse_pairs = cell_pairs.filter("NOT crowded AND size <= met_size").select(
        "cell", "met"
    )
    cell_neighbours = _join_on_cell(members, sparse_pairs, hot).selectExpr(
        "met AS cell", "node AS other"
    )
    sparse_edges = symmetrize_edges(
        _join_on_cell(members, cell_neighbours, hot).select("node", "other")
    ).distinct()
    dense_pairs = cell_pairs.filter("crowded").select("cell", "met")
    if dense_pairs.isEmpty():
        return sparse_edges.groupBy("node").agg(F.count("*").alias("neighbours"))

    dense_members = _join_on_cell(
        members, dense_pairs.select("cell").distinct(), hot, "left_semi"
    )
    # Identify each set of cells by a 128-bit hash to avoid collecting an order's cells in an array.
    digest = F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(seed), "cell")).alias(f"half_{seed}")
            for seed in (1, 2)
        )
    )
    node_classes = pin(dense_members.groupBy("node").agg(digest.alias("circle")))
    class_cells = lookup_join(dense_members, node_classes, ["node"]).groupBy(
        "circle", "logger", "is_pending", "cell"
    )
    class_graph = _CircleGraph(
        pin(class_cells.agg(F.count("*").alias("orders"))), dense_pairs, hot
    )

    # Avoid double counting a sparse edge when its two classes are also adjacent.
    edges = lookup_join(sparse_edges, node_classes, ["node"])
    edges = lookup_join(edges, node_classes.toDF("other", "other_circle"), ["other"])
    has_classes = F.isnotnull("circle") & F.isnotnull("other_circle")
    extra_edges = union_all(
        [edges.filter(~has_classes), class_graph.unlinked(edges.filter(has_classes))]
    )
    dense_counts = lookup_join(node_classes, class_graph.reach(), ["circle"])
    counts = union_all([dense_counts, extra_edges.withColumn("n", F.lit(1))])
    return counts.groupBy("node").agg(F.sum("n").alias("neighbours"))


class _CircleGraph:
    """Graph of equivalence classes (``circle``), built from the ``orders`` count per class and cell.

    A class's *main* logger is the one that contributes the most neighbours. Those are counted from
    cell totals; only the additional edges from its other loggers are materialized.
    """

    def __init__(self, class_cells: DataFrame, cell_pairs: DataFrame, hot: HotValues):
        adjacent_cells = (
            _join_on_cell(class_cells, cell_pairs, hot)
            .drop("cell")
            .withColumnRenamed("met", "cell")
        )
        adjacent_cells = pin(adjacent_cells.distinct())

        # An order is in at most one pending cell per logger, so those totals never double count.
        pending = class_cells.filter("is_pending")
        registered = adjacent_cells.filter("NOT is_pending")
        cell_counts = union_all(
            _join_on_cell(
                left, right.groupBy("cell").agg(F.sum("orders").alias("n")), hot
            )
            for left, right in ((pending, registered), (registered, pending))
        )
        logger_counts = cell_counts.groupBy("circle", "logger").agg(
            F.sum("n").alias("n")
        )
        self._main = pin(
            max_row_per_key(logger_counts, ["circle"], ["n"])
            .join(adjacent_cells, ["circle", "logger"])
            .groupBy("circle", "logger", "n")
            .agg(F.collect_set("cell").alias("reached"))
        )
        member_cells = class_cells.groupBy(
            F.col("circle").alias("other_circle"), "logger"
        )
        self._held = pin(member_cells.agg(F.collect_set("cell").alias("held")))

        secondary_cells = lookup_join(
            adjacent_cells, self._main, ["circle", "logger"], "left_anti"
        )
        targets = class_cells.selectExpr(
            "cell", "circle AS other_circle", "orders AS n"
        )
        edges = _join_on_cell(
            targets, secondary_cells.select("circle", "cell"), hot
        ).select(*_CIRCLE_PAIR_COLUMNS, "n")
        self._further = pin(self._not_by_main(edges.distinct()))

    def reach(self) -> DataFrame:
        """Return the number of neighbouring orders, ``n``, for each ``circle``."""
        counts = union_all(
            rows.select("circle", "n") for rows in (self._main, self._further)
        )
        return counts.groupBy("circle").agg(F.sum("n").alias("n"))

    def unlinked(self, pairs: DataFrame) -> DataFrame:
        """Return rows whose ``circle`` and ``other_circle`` are not linked by a dense cell pair."""
        return lookup_join(
            self._not_by_main(pairs), self._further, _CIRCLE_PAIR_COLUMNS, "left_anti"
        )

    def _not_by_main(self, pairs: DataFrame) -> DataFrame:
        rows = lookup_join(pairs, self._main.drop("n"), ["circle"])
        rows = lookup_join(rows, self._held, ["other_circle", "logger"])
        return rows.filter("held IS NULL OR NOT arrays_overlap(reached, held)").select(
            pairs.columns
        )
