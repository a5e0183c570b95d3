"""Reconcile shipments (the stage) with registrations (the registry).

A *pair* is the composite key of trimmed order code and logger. A delivered stage row is *pending*
until its pair has a registration.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldtally import defaults
from coldtally.functions.labels import LABEL_INPUTS, LabelRules, LabelRule
from coldtally.functions.text import normalize_key, prevent_inlining, has_pair
from coldtally.functions.times import days_between
from coldtally.operators.grouping import max_row_per_key
from coldtally.operators.joins import (
    lookup_join,
    lookup_join_grouped,
    may_be_hot,
    union_all,
)
from coldtally.operators.registry import Registry, aggregate_by_pair
from coldtally.operators.skew import HotValues, find_hot_values
from coldtally.sources.schemas import STAGE_COLUMNS
from coldtally.sources.tables import Source, Tables
from coldtally.storage.scratch import pin
from coldtally.vocabulary import IN_TRANSIT, PAIR_KEYS, PENDING, REGISTERED

_PRIORITY_COLUMNS = ["is_delivered", "delivered_at", "collected_at"]

#: A pair's *main row* is its maximum stage row by these columns, prioritizing the latest delivery.
MAIN_ROW_ORDER = _PRIORITY_COLUMNS + [
    name for name in STAGE_COLUMNS if name not in _PRIORITY_COLUMNS
]

#: Helper column that distinguishes duplicate stage rows so salting can spread them across tasks.
ROW_TAG = "row_in_file"

#: Main row columns included in stored SLA items.
STORED_SLA_COLUMNS = ("site_id", "equipment", "mode_label")


def delivery_time() -> Column:
    """Return the delivery time, or null in transit, when ``delivered_at`` is only a forecast."""
    return F.when(F.col("is_delivered"), F.col("delivered_at"))


def status(is_registered: Column) -> Column:
    """Return the row's status: registered or pending if delivered, otherwise in transit."""
    delivered_status = F.when(is_registered, REGISTERED).otherwise(PENDING)
    return F.when(F.col("is_delivered"), delivered_status).otherwise(IN_TRANSIT)


def _is_on_time(deadline_days: int) -> Column:
    return F.coalesce(F.col("days") <= deadline_days, F.lit(False))


def _with_timing(items_df: DataFrame, deadline_days: int) -> DataFrame:
    days = days_between("delivery_time", "included_at")
    return items_df.withColumn("days", days).withColumn(
        "on_time", _is_on_time(deadline_days)
    )


def with_pair_keys(df: DataFrame) -> DataFrame:
    """Add ``order_key``, ``logger_key`` and ``delivery_time`` to stage rows or stage changes."""
    return df.withColumns(
        {
            "order_key": normalize_key("order_code"),
            "logger_key": normalize_key("logger"),
            "delivery_time": delivery_time(),
        }
    )


def main_rows(stage_df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Deduplicate the stage to each pair's main row.

    Returns the pair keys, ``is_delivered``, ``delivery_time`` and ``columns``. Columns after the
    last requested one in ``MAIN_ROW_ORDER`` cannot affect the result, so they are neither read nor
    shuffled.
    """
    keyed_df = stage_df.filter(has_pair())
    if not columns:
        return keyed_df.groupBy(*PAIR_KEYS).agg(
            F.max("is_delivered").alias("is_delivered"),
            F.max("delivery_time").alias("delivery_time"),
        )
    sort_keys = MAIN_ROW_ORDER[
        : 1 + max(map(MAIN_ROW_ORDER.index, ["delivered_at", *columns]))
    ]
    return max_row_per_key(
        keyed_df.select(*PAIR_KEYS, *sort_keys), PAIR_KEYS, sort_keys
    ).select(
        *PAIR_KEYS, "is_delivered", delivery_time().alias("delivery_time"), *columns
    )


class Reconciliation:
    """Base datasets for the jobs, built as lazy plans over one set of input tables.

    Neither side of a join is assumed to be small. Hot keys are salted whenever the stage or the
    items are joined to a table with one row per key.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self.tables = Tables.of(spark, source)
        self.registry = Registry(self.tables)

    @cached_property
    def rules(self) -> LabelRules:
        return LabelRules(
            LabelRule(*row) for row in self.tables.settings("label_rules")
        )

    def labelled(self, df: DataFrame, *labels: str) -> DataFrame:
        """Add the given labels (all three by default) to a DataFrame with the stage columns."""
        return self.rules.labelled(df, labels or LABEL_INPUTS)

    @cached_property
    def stage(self) -> DataFrame:
        """All stage rows with pair keys, delivery time and, for file sources, the row index."""
        df = self.tables["shipment_stage"]
        if self.tables.path("shipment_stage"):
            df = df.withColumn(ROW_TAG, F.col("_metadata.row_index"))
        return with_pair_keys(df)

    @cached_property
    def hot_keys(self) -> HotValues:
        """Hot order keys, logger keys and site ids in the stage."""
        return find_hot_values(self.stage, [*PAIR_KEYS, "site_id"], ROW_TAG)

    def for_several_outputs(
        self, *sla_columns: str, whole_rows: bool = False
    ) -> "Reconciliation":
        """Return an equivalent reconciliation that materializes shared joins once.

        ``sla_columns`` are the main row columns that will be requested with SLA items.
        Set ``whole_rows`` if most stage rows are also needed, with their columns and status.
        """
        hot_values = (self.hot_keys, self.registry.hot_pairs) if whole_rows else ()
        if whole_rows and not any(may_be_hot(PAIR_KEYS, hot) for hot in hot_values):
            return _CogroupedReconciliation(self, sla_columns)
        return _MaterializedReconciliation(self, sla_columns)

    def with_status(self, stage_df: DataFrame) -> DataFrame:
        """Add ``status`` without duplicating rows. Filter beforehand to get predicate pushdown."""
        registered_df = self.registry.pairs.select(
            *PAIR_KEYS, F.lit(True).alias("_registered")
        )
        joined_df = lookup_join_grouped(
            stage_df, registered_df, PAIR_KEYS, "left", self.hot_keys
        )
        return joined_df.withColumn("status", status(F.col("_registered"))).drop(
            "_registered"
        )

    @cached_property
    def shipments(self) -> DataFrame:
        """All stage rows with their ``status``."""
        return self.with_status(self.stage)

    @cached_property
    def delivered(self) -> DataFrame:
        """The delivered stage rows."""
        return self.stage.filter("is_delivered")

    def _pending_among(self, delivered_df: DataFrame) -> DataFrame:
        pending_df = lookup_join_grouped(
            delivered_df, self.registry.pairs, PAIR_KEYS, "left_anti", self.hot_keys
        )
        return pending_df.withColumn("status", F.lit(PENDING))

    @cached_property
    def pending(self) -> DataFrame:
        """The pending stage rows."""
        return self._pending_among(self.delivered)

    def delivered_of(self, *equipment: str) -> DataFrame:
        """Return delivered stage rows of the given equipment types, with their labels."""
        label = F.col("equipment")
        df = self.labelled(self.delivered, "equipment")
        df = df.withColumn("equipment", prevent_inlining(label)).filter(
            label.isin(*equipment)
        )
        return self.labelled(df, "mode_label", "thermal_type")

    def pending_of(self, *equipment: str) -> DataFrame:
        """Return pending stage rows of the given equipment types, with their labels."""
        return self._pending_among(self.delivered_of(*equipment))

    def unregistered_of(self, *equipment: str) -> DataFrame:
        """Return pending rows of the given equipment types whose order has no registrations."""
        df = self.delivered_of(*equipment).withColumn("status", F.lit(PENDING))
        registered_df = self.registry.registered_orders
        return lookup_join(df, registered_df, ["order_key"], "left_anti", self.hot_keys)

    def main_rows(self, *columns: str) -> DataFrame:
        """Return one row per stage pair, with the requested source columns and labels."""
        labels = [name for name in columns if name in LABEL_INPUTS]
        source_columns = {
            column for name in columns for column in LABEL_INPUTS.get(name, [name])
        }
        df = main_rows(self.stage, sorted(source_columns))
        if labels:
            df = self.labelled(df, *labels)
        return df.select(*PAIR_KEYS, "is_delivered", "delivery_time", *columns)

    def pairs(self, *columns: str) -> DataFrame:
        """Return main rows with their ``status``, ``registrations`` and ``first_included_at``."""
        joined_df = self.main_rows(*columns).join(
            self.registry.pairs, PAIR_KEYS, "left"
        )
        return joined_df.withColumn("status", status(F.isnotnull("registrations")))

    def pending_pairs(self, *columns: str) -> DataFrame:
        """Return the main rows of pending pairs."""
        delivered_df = self.main_rows(*columns).filter("is_delivered")
        return delivered_df.join(self.registry.pairs, PAIR_KEYS, "left_anti").drop(
            "is_delivered"
        )

    @cached_property
    def all_pairs(self) -> DataFrame:
        """Full outer join of stage and registry pairs, so jobs don't have to reconcile twice.

        ``is_delivered`` is null for registry-only pairs, and ``registrations`` for stage-only ones.
        """
        return self.main_rows().join(self.registry.pairs, PAIR_KEYS, "full")

    @cached_property
    def registry_only_pairs(self) -> DataFrame:
        """Registered pairs with no matching stage row, delivered or not."""
        return self.registry.pairs.join(self.main_rows(), PAIR_KEYS, "left_anti")

    def timed(
        self, registrations_df: DataFrame, *columns: str, deadline_days: int
    ) -> DataFrame:
        """Return registrations of delivered pairs, with SLA timing and the main row's ``columns``.

        ``days`` counts calendar days from delivery to registration. ``on_time`` is never null: an
        item missing either timestamp counts as late.
        """
        deliveries_df = (
            self.main_rows(*columns).filter("is_delivered").drop("is_delivered")
        )
        matched_df = lookup_join_grouped(
            registrations_df, deliveries_df, PAIR_KEYS, "inner", self.registry.hot_pairs
        )
        return _with_timing(matched_df, deadline_days)

    def sla_items(
        self, *columns: str, deadline_days: int = defaults.DEADLINE_DAYS
    ) -> DataFrame:
        """Return the SLA-eligible registrations with their timing columns."""
        return self.timed(
            self.registry.sla_registrations, *columns, deadline_days=deadline_days
        )


class _MaterializedReconciliation(Reconciliation):
    """Materializes the join of registrations to main rows and reuses it wherever possible."""

    def __init__(self, base: Reconciliation, sla_columns: Sequence[str]):
        super().__init__(base.spark, base.tables)
        registry = base.registry
        self.rules = base.rules
        self._sla_columns = sla_columns
        flagged_orders_df = lookup_join(
            registry.orders, registry.excluded_orders, ["order_key"]
        )
        items_df = registry.resolved(registry.items, orders=flagged_orders_df)
        self._matched = self._match(base, items_df)
        self.registry.registrations = self._matched.select(
            items_df.drop("listed").columns
        )

    def _match(self, base: Reconciliation, items_df: DataFrame) -> DataFrame:
        main_df = base.main_rows(*self._sla_columns)
        return pin(
            lookup_join_grouped(
                items_df, main_df, PAIR_KEYS, "left", base.registry.hot_pairs
            )
        )

    @cached_property
    def registry_only_pairs(self) -> DataFrame:
        return aggregate_by_pair(self._matched.filter(F.isnull("is_delivered")))

    def sla_items(
        self, *columns: str, deadline_days: int = defaults.DEADLINE_DAYS
    ) -> DataFrame:
        if not set(columns) <= set(self._sla_columns):
            return super().sla_items(*columns, deadline_days=deadline_days)
        eligible_df = self._matched.filter("is_delivered AND listed IS NULL")
        items_df = eligible_df.select(
            *self.registry.registrations.columns, "delivery_time", *columns
        )
        return _with_timing(items_df, deadline_days)


class _CogroupedReconciliation(_MaterializedReconciliation):
    """Cogroups stage rows and registrations by pair, so each side is shuffled only once.

    The same window gives stage rows their status and registrations their main row. Each pair is
    processed by a single task, so this is unsuitable for tables with hot pairs.
    """

    def _match(self, base: Reconciliation, items_df: DataFrame) -> DataFrame:
        # Salt null keys to avoid skew. The leading space prevents collisions with trimmed keys.
        salt = (
            F.col(ROW_TAG) if ROW_TAG in base.stage.columns else F.spark_partition_id()
        )
        salted_keys = (
            F.coalesce(key, F.concat(F.lit(" "), salt)).alias(key) for key in PAIR_KEYS
        )
        stage_df = base.stage.select(
            *STAGE_COLUMNS, *salted_keys, F.lit(True).alias("_is_staged")
        )
        combined_df = union_all(
            [stage_df, items_df.withColumn("_is_staged", F.lit(False))]
        )
        # Repartition first, or the window would also shuffle its struct argument, a copy of each row.
        combined_df = combined_df.repartition(*PAIR_KEYS)

        is_staged = F.col("_is_staged")
        pair_window = Window.partitionBy(*PAIR_KEYS)
        pair_aggregates = {
            "_main": F.max(F.when(is_staged, F.struct(*MAIN_ROW_ORDER))).over(
                pair_window
            ),
            "_registered": F.max(~is_staged).over(pair_window),
        }
        source_columns = (
            column
            for name in self._sla_columns
            for column in LABEL_INPUTS.get(name, [name])
        )
        filled_columns = {
            name: F.when(is_staged, F.col(name)).otherwise(F.col("_main")[name])
            for name in ("is_delivered", "delivered_at", *source_columns)
        }
        # The pair keys can be derived from these two columns, so they need not be materialized.
        for name, key in zip(("order_code", "logger"), PAIR_KEYS, strict=True):
            filled_columns[name] = F.when(is_staged, F.col(name)).otherwise(F.col(key))
        combined_df = with_pair_keys(
            pin(
                combined_df.withColumns(pair_aggregates)
                .withColumns(filled_columns)
                .drop("_main", *PAIR_KEYS)
            )
        )

        status_column = status(F.col("_registered")).alias("status")
        self.stage = combined_df.filter(is_staged).select(
            *STAGE_COLUMNS, *PAIR_KEYS, "delivery_time", status_column
        )
        return self.labelled(combined_df.filter(~is_staged))

    def with_status(self, stage_df: DataFrame) -> DataFrame:
        return stage_df


class StoredReconciliation(Reconciliation):
    """Reads datasets from a stored reconciliation where available.

    Statuses, labels and SLA items need no joins, and pending rows have their own partition.
    """

    def _stored(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.tables.reconciled}/{name}")

    @cached_property
    def delivered(self) -> DataFrame:
        # Pass the schema explicitly: an empty table has no status partitions to infer it from.
        reader = self.spark.read.schema(self._stored("in_transit").schema)
        return reader.parquet(f"{self.tables.reconciled}/delivered")

    @cached_property
    def stage(self) -> DataFrame:
        return self.delivered.unionByName(self._stored("in_transit"))

    @cached_property
    def registry_only_pairs(self) -> DataFrame:
        return self._stored("registry_only")

    def labelled(self, df: DataFrame, *labels: str) -> DataFrame:
        return df if "equipment" in df.columns else super().labelled(df, *labels)

    def for_several_outputs(
        self, *sla_columns: str, whole_rows: bool = False
    ) -> Reconciliation:
        return self

    def with_status(self, stage_df: DataFrame) -> DataFrame:
        return stage_df

    def _pending_among(self, delivered_df: DataFrame) -> DataFrame:
        return delivered_df.filter(F.col("status") == PENDING)

    def delivered_of(self, *equipment: str) -> DataFrame:
        return self.delivered.filter(F.col("equipment").isin(*equipment))

    def sla_items(
        self, *columns: str, deadline_days: int = defaults.DEADLINE_DAYS
    ) -> DataFrame:
        if not set(columns) <= set(STORED_SLA_COLUMNS):
            return super().sla_items(*columns, deadline_days=deadline_days)
        return self._stored("sla_items").withColumn(
            "on_time", _is_on_time(deadline_days)
        )


def reconcile(spark: SparkSession, source: Source) -> Reconciliation:
    """Return the stored reconciliation if ``source`` specifies one, otherwise a lazy one."""
    tables = Tables.of(spark, source)
    return (StoredReconciliation if tables.reconciled else Reconciliation)(
        spark, tables
    )
