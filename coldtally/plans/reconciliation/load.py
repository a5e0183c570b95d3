"""Run the reconciliation and store the results for the reports and the dashboard."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtally import defaults
from coldtally.functions.text import pair_key
from coldtally.functions.times import month_label
from coldtally.operators.reconcile import (
    ROW_TAG,
    STORED_SLA_COLUMNS,
    Reconciliation,
    reconcile,
)
from coldtally.operators.tasks import run_concurrently
from coldtally.sources.tables import Source, Tables
from coldtally.storage.paths import replacing
from coldtally.storage.scratch import output_folder
from coldtally.vocabulary import IN_TRANSIT


def reconcile_load(
    spark: SparkSession,
    source: Source,
    *,
    deadline_days: int = defaults.DEADLINE_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Add status and labels to every stage row, and write the four reconciled datasets.

    Writes ``delivered``, ``in_transit``, ``registry_only`` and ``sla_items`` to
    ``<output>/reconciled``, replacing any previous tables as a unit. Other jobs reuse them when
    their source sets ``reconciled`` to that folder. Returns the first two, read back from storage.
    """
    recon = Reconciliation(spark, source).for_several_outputs(*STORED_SLA_COLUMNS)
    # In-transit rows need no registry lookup to determine their status.
    in_transit = recon.stage.filter("NOT is_delivered").withColumn(
        "status", F.lit(IN_TRANSIT)
    )
    delivered = recon.with_status(recon.delivered)
    writers = {
        "delivered": recon.labelled(delivered)
        .drop(ROW_TAG)
        .write.partitionBy("status"),
        "in_transit": recon.labelled(in_transit).drop(ROW_TAG).write,
        "registry_only": recon.registry_only_pairs.write,
        "sla_items": recon.sla_items(
            *STORED_SLA_COLUMNS, deadline_days=deadline_days
        ).write,
    }
    target = output_folder(spark, output) / "reconciled"
    with replacing(target) as temp_dir:
        write_tasks = (
            partial(writer.parquet, (temp_dir / name).path)
            for name, writer in writers.items()
        )
        run_concurrently(spark, write_tasks)

    return reconcile(spark, Tables(spark, reconciled=target.path)).shipments.select(
        "order_code",
        "logger",
        "site_id",
        "collected_at",
        F.col("delivery_time").alias("delivered_at"),
        "status",
        "equipment",
        "mode_label",
        "thermal_type",
        month_label("collected_at").alias("collected_month"),
        month_label("delivery_time").alias("delivered_month"),
        pair_key().alias("pair_key"),
    )
