"""Build the dashboard snapshot: stage records, SLA records and a metadata header."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from coldtally import defaults
from coldtally.operators.joins import union_all
from coldtally.operators.reconcile import reconcile
from coldtally.plans.dashboard import records
from coldtally.sinks.snapshot import SnapshotStore
from coldtally.sources.tables import Source
from coldtally.storage.scratch import output_folder

log = logging.getLogger(__name__)


def snapshot_metadata(
    spark: SparkSession,
    source: Source,
    *,
    stage_min_date: date | None = defaults.STAGE_MIN_DATE,
    sla_min_date: date | None = defaults.SLA_MIN_DATE,
    deadline_days: int = defaults.DEADLINE_DAYS,
    run_time: datetime = defaults.RUN_TIME,
) -> DataFrame:
    """Return one row with the snapshot's timestamp, parameters and dataset row counts."""
    recon = reconcile(spark, source)
    in_scope = records.is_since("delivery_time", sla_min_date) & F.col("is_delivered")
    per_order = recon.all_pairs.groupBy("order_key").agg(
        F.count_if(F.isnull("is_delivered")).alias("registry_only"),
        F.sum(F.when(in_scope, F.col("registrations"))).alias("items"),
    )
    order_metrics = per_order.join(
        recon.registry.excluded_orders, "order_key", "full"
    ).selectExpr(
        "int(listed IS NOT NULL) AS excluded_orders",
        "registry_only",
        "if(listed IS NULL, items, 0) AS sla_items",
    )
    stage_metrics = recon.stage.filter(
        records.is_since("collected_at", stage_min_date)
    ).selectExpr(
        "int(is_delivered) AS delivered_rows", "int(NOT is_delivered) AS transit_rows"
    )
    metric_cols = [
        "excluded_orders",
        "registry_only",
        *stage_metrics.columns,
        "sla_items",
    ]
    totals = (
        union_all([order_metrics, stage_metrics])
        .agg(*(F.sum(c).alias(c) for c in metric_cols))
        .fillna(0)
    )
    run_params = records.parameters(
        run_time, stage_min_date, sla_min_date, deadline_days
    )
    return totals.select(*run_params, "*")


def dashboard_refresh(
    spark: SparkSession,
    source: Source,
    *,
    stage_min_date: date | None = defaults.STAGE_MIN_DATE,
    sla_min_date: date | None = defaults.SLA_MIN_DATE,
    deadline_days: int = defaults.DEADLINE_DAYS,
    run_time: datetime = defaults.RUN_TIME,
    source_name: str = defaults.SOURCE_NAME,
    compression: str = "gzip",
    output: str | None = None,
) -> DataFrame:
    """Build a snapshot and publish it as the current one under ``<output>/snapshots``.

    The snapshot is published only after read-back validation, and the previous one is kept as a
    backup. Logs row counts and returns the stored records, with ``dataset`` set to ``stage`` or
    ``sla``. JSON repeats every field name in every record, so the files are compressed with the
    ``compression`` codec; pass ``none`` to disable this.
    """
    recon = reconcile(spark, source).for_several_outputs(
        *records.SLA_LABELS, whole_rows=True
    )
    recent_rows = recon.stage.filter(records.is_since("collected_at", stage_min_date))
    observation = Observation()
    delivered_metric = F.count_if("is_delivered").alias("delivered")
    shipments = recon.labelled(recon.with_status(recent_rows)).observe(
        observation, delivered_metric
    )
    items = recon.sla_items(*records.SLA_LABELS, deadline_days=deadline_days)
    items = items.filter(records.is_since("delivery_time", sla_min_date))
    run_params = records.parameters(
        run_time, stage_min_date, sla_min_date, deadline_days
    )

    store = SnapshotStore(output_folder(spark, output) / "snapshots", compression)
    counts = store.save(
        {
            "stage": shipments.select(records.stage_record()),
            "sla": items.select(records.sla_record()),
            "metadata": records.header(recon, run_params, source_name),
        }
    )
    stage_count = counts["stage"]
    delivered_count = observation.get["delivered"] if counts["stage"] else 0
    log_args = (
        stage_count,
        delivered_count,
        stage_count - delivered_count,
        counts["sla"],
    )
    log.info("stage: %d (%d delivered, %d in transit), SLA: %d", *log_args)
    return union_all(
        store.read(name).select(F.lit(name).alias("dataset"), "*")
        for name in ("stage", "sla")
    )
