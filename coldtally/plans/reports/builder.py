"""Shared builder for all pending logger reports."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtally.functions.text import logger_prefix, or_empty, pair_key
from coldtally.functions.times import day_first_date, day_first_time, month_label
from coldtally.operators import summaries
from coldtally.operators.order_summary import DateOrder, summarize_orders
from coldtally.operators.tasks import run_concurrently
from coldtally.operators.windows import SplitWindow
from coldtally.plans.reports import titles
from coldtally.sinks.report import write_report
from coldtally.sinks.workbook import NamedTable
from coldtally.storage.paths import Location, replacing
from coldtally.storage.scratch import pin, unpin
from coldtally.vocabulary import PAIR_KEYS

log = logging.getLogger(__name__)

_STORED_TEXT_COLUMNS = ["order_code", "logger", "state", "packaging", "thermal_range"]
_DERIVED_TEXT_COLUMNS = ["mode_label", "thermal_type", "equipment", "status"]

#: Columns that a report requires from the labelled pending rows.
REPORT_INPUT_COLUMNS = [
    *_STORED_TEXT_COLUMNS,
    *_DERIVED_TEXT_COLUMNS,
    *PAIR_KEYS,
    "collected_at",
    "delivery_time",
]


@dataclass(frozen=True)
class Report:
    """A report definition: a detail table, sorted by descending collection time, and its summaries.

    With a ``cutoff``, the detail and the order summary are also split by delivery date.
    ``unregistered_orders`` marks the report on orders that have no registrations.
    ``part_length`` splits each order's lists across multiple rows, as in ``summarize_orders``.
    """

    equipment: str
    cutoff: date | None = None
    with_prefix: bool = False
    unregistered_orders: bool = False
    date_order: DateOrder = "calendar"
    part_length: int | None = None

    @property
    def stem(self) -> str:
        """The base name of the report's folder and files."""
        equipment_slug = "_".join(self.equipment.lower().split())
        return f"{equipment_slug}_pendentes" + (
            "_pedidos_zerados" if self.unregistered_orders else ""
        )

    @property
    def detail_headers(self) -> dict[str, str]:
        hidden_cols = set() if self.with_prefix else {"logger_prefix"}
        hidden_cols |= (
            set() if self.unregistered_orders else {"pair_key", "order_unregistered"}
        )
        count_label = (
            f"loggers {self.equipment}" if self.unregistered_orders else self.equipment
        )
        headers = {
            name: title
            for name, title in titles.DETAIL_HEADERS.items()
            if name not in hidden_cols
        }
        return {**headers, "order_pending": f"Qtd {count_label} pendentes no pedido"}

    def write(self, pending_df: DataFrame, target: Location) -> DataFrame:
        """Write the report for ``pending_df``, overwriting ``target``, and return the detail rows.

        The input is reconciled and materialized once, then reused for every table.
        """
        sort_keys = ["collected_at", "order_code", "logger"]
        sort_order = [
            F.desc_nulls_last(sort_keys[0]),
            *map(F.asc_nulls_last, sort_keys[1:]),
        ]
        bucket_cols = (
            [summaries.cutoff_bucket(self.cutoff).alias("bucket")]
            if self.cutoff
            else []
        )
        window = SplitWindow(
            pending_df.select(*REPORT_INPUT_COLUMNS, *bucket_cols), (), sort_order
        )
        df = window.rows
        bucket_kwargs = {"bucket_line": "bucket"} if self.cutoff else {}
        detail_df, orders_df, dimensions_df, totals_df = run_concurrently(
            target.spark,
            [
                lambda: pin(
                    self._detail(
                        window.rank("position", sort_keys, "line", **bucket_kwargs), df
                    )
                ),
                lambda: pin(self._orders(df)),
                lambda: pin(summaries.summarize_dimensions(df, self._dimensions())),
                lambda: pin(self._totals(df)),
            ],
        )
        window.release()
        with replacing(target) as staging_dir:
            tables = self._tables(detail_df, orders_df, dimensions_df, totals_df)
            write_tasks = [
                lambda: (staging_dir / "totals").store(totals_df).collect(),
                lambda: write_report(tables, staging_dir, self.stem, self._csv_files()),
            ]
            totals_rows, _ = run_concurrently(target.spark, write_tasks)
        for row in sorted(totals_rows, key=lambda row: row.position):
            log_args = self.stem, row.label, row.orders, row.loggers
            log.info("%s, %s: %d orders, %d loggers", *log_args)
        unpin(orders_df, dimensions_df, totals_df)
        return detail_df.drop("line", "bucket_line")

    def _detail(self, ranked_df: DataFrame, pending_df: DataFrame) -> DataFrame:
        display_cols = {name: or_empty(name) for name in _STORED_TEXT_COLUMNS}
        for event, time_col in (
            ("collected", "collected_at"),
            ("delivered", "delivery_time"),
        ):
            display_cols[f"{event}_time"] = day_first_time(time_col)
            display_cols[f"{event}_date"] = day_first_date(time_col)
            display_cols[f"{event}_month"] = month_label(time_col)
        display_cols["logger_prefix"] = logger_prefix("logger")
        display_cols["pair_key"] = or_empty(pair_key())
        display_cols["order_unregistered"] = F.lit("Sim")
        bucket_cols = ["bucket", "bucket_line"] if self.cutoff else []
        with_counts_df = summaries.with_order_pending(ranked_df, pending_df)
        return with_counts_df.withColumns(display_cols).select(
            *self.detail_headers, *bucket_cols, "position", "line"
        )

    def _orders(self, df: DataFrame) -> DataFrame:
        all_scope_df = df.withColumn("scope", F.lit("all"))
        scoped_df = (
            summaries.explode_scopes(df, self.cutoff) if self.cutoff else all_scope_df
        )
        sort_event = "collected" if self.unregistered_orders else "delivered"
        summary_df = summarize_orders(
            scoped_df, ["scope"], sort_event, self.date_order, self.part_length
        )
        if not self.part_length:
            return summary_df
        parts_df = summary_df.withColumnRenamed("position", "order_position")
        return SplitWindow(parts_df, ["scope"], ["order_position", "part"]).row_number(
            "position"
        )

    def _dimensions(self) -> dict[str, Column]:
        dimensions = summaries.report_dimensions().items()
        return {
            name: label
            for name, label in dimensions
            if name != "prefix" or self.with_prefix
        }

    def _totals(self, df: DataFrame) -> DataFrame:
        if self.cutoff:
            return summaries.summarize_cutoff(df, self.cutoff, [self.equipment])
        return df.agg(
            F.lit(self.equipment).alias("equipment"),
            F.lit(1).alias("position"),
            F.lit("Total").alias("label"),
            F.count_distinct(or_empty("order_key")).alias("orders"),
            F.count("*").alias("loggers"),
        )

    def _sides(self) -> dict[str, tuple[str, str]]:
        """Map each side of the cutoff to its detail table name and CSV folder name."""
        cutoff_str = f"{self.cutoff:%d-%m-%Y}" if self.cutoff else None
        return {
            side: (f"Entrega {label} {cutoff_str}", f"{self.stem}_{label}_{cutoff_str}")
            for side, label in titles.CUTOFF_SIDE_LABELS.items()
            if cutoff_str
        }

    def _csv_files(self) -> dict[str, str]:
        return {titles.DETAIL: f"{self.stem}_analitico", **dict(self._sides().values())}

    def _tables(
        self,
        detail_df: DataFrame,
        orders_df: DataFrame,
        dimensions_df: DataFrame,
        totals_df: DataFrame,
    ) -> list[NamedTable]:
        def build_summary_table(
            name: str, df: DataFrame, headers: dict[str, str]
        ) -> NamedTable:
            return NamedTable(name, df.withColumnRenamed("position", "line"), headers)

        def build_order_table(name: str, scope: str) -> NamedTable:
            headers = titles.ORDER_HEADERS | (
                {"part": "Parte"} if self.part_length else {}
            )
            return build_summary_table(
                name, orders_df.filter(F.col("scope") == scope), headers
            )

        def build_detail_table(name: str, bucket: str) -> NamedTable:
            bucket_df = detail_df.filter(F.col("bucket") == bucket).withColumn(
                "line", F.col("bucket_line")
            )
            return NamedTable(
                name, bucket_df, self.detail_headers, optional=bucket == "undated"
            )

        tables = [
            NamedTable(titles.DETAIL, detail_df, self.detail_headers),
            build_order_table(titles.BY_ORDER, "all"),
        ]
        for dimension in self._dimensions():
            name, header = titles.DIMENSIONS[dimension]
            counts_df = dimensions_df.filter(F.col("dimension") == dimension)
            tables.append(
                build_summary_table(
                    name, counts_df, {"label": header, **titles.COUNT_HEADERS}
                )
            )
        if not self.cutoff:
            return tables
        return [
            *(
                build_detail_table(name, side)
                for side, (name, _) in self._sides().items()
            ),
            build_summary_table(titles.BY_CUTOFF, totals_df, titles.CUTOFF_HEADERS),
            *(
                build_order_table(f"Resumo pedidos {label}", side)
                for side, label in titles.CUTOFF_SIDE_LABELS.items()
            ),
            *tables,
            build_detail_table(titles.UNDATED, "undated"),
        ]
