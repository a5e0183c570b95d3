"""The three full pending logger reports, generated individually or in a single run.

Each writes a folder with ``tables``, ``workbook``, ``csv``, ``totals`` and ``manifest``.
``part_length`` splits each order's lists into rows of about that many characters, for
orders that are too large for a single row.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtally import defaults
from coldtally.operators.joins import lookup_join, union_all
from coldtally.operators.order_summary import DateOrder
from coldtally.operators.reconcile import Reconciliation, reconcile
from coldtally.operators.tasks import run_concurrently
from coldtally.plans.reports.builder import REPORT_INPUT_COLUMNS, Report
from coldtally.sinks.report import read_manifest
from coldtally.sources.tables import Source
from coldtally.storage.paths import Location, publish, promote_folder, replacing
from coldtally.storage.scratch import output_folder
from coldtally.vocabulary import OTHER_EQUIPMENT, SYOS


def pending_report(
    spark: SparkSession,
    source: Source,
    *,
    equipment: str = SYOS,
    cutoff: date = defaults.CUTOFF,
    date_order: DateOrder = "calendar",
    part_length: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Report the delivered but unregistered loggers of one type, split at the delivery cutoff."""
    report = Report(equipment, cutoff, date_order=date_order, part_length=part_length)
    pending_df = reconcile(spark, source).pending_of(equipment)
    return report.write(pending_df, output_folder(spark, output) / report.stem)


def prefix_report(
    spark: SparkSession,
    source: Source,
    *,
    equipment: str = OTHER_EQUIPMENT,
    cutoff: date = defaults.CUTOFF,
    date_order: DateOrder = "calendar",
    part_length: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Report pending loggers of unrecognized equipment, with the prefixes that match no rule."""
    options = {"date_order": date_order, "part_length": part_length}
    report = Report(equipment, cutoff, with_prefix=True, **options)
    pending_df = reconcile(spark, source).pending_of(equipment)
    return report.write(pending_df, output_folder(spark, output) / report.stem)


def unregistered_report(
    spark: SparkSession,
    source: Source,
    *,
    equipment: str = SYOS,
    date_order: DateOrder = "calendar",
    part_length: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Report the pending loggers of one type whose order has no registered devices."""
    options = {"date_order": date_order, "part_length": part_length}
    report = Report(equipment, unregistered_orders=True, **options)
    unregistered_df = reconcile(spark, source).unregistered_of(equipment)
    return report.write(unregistered_df, output_folder(spark, output) / report.stem)


def standard_report_rows(recon: Reconciliation) -> DataFrame:
    """Return all report rows with ``syos``, ``outros`` and ``unregistered`` membership flags."""
    registered_df = recon.registry.registered_orders.withColumn(
        "order_registered", F.lit(True)
    )
    pending_df = recon.pending_of(SYOS, OTHER_EQUIPMENT)
    pending_df = lookup_join(
        pending_df, registered_df, ["order_key"], hot=recon.hot_keys
    )
    is_syos = F.col("equipment") == SYOS
    return pending_df.select(
        *REPORT_INPUT_COLUMNS,
        is_syos.alias("syos"),
        (~is_syos).alias("outros"),
        (is_syos & F.isnull("order_registered")).alias("unregistered"),
    )


def all_reports_run(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = defaults.CUTOFF,
    date_order: DateOrder = "calendar",
    part_length: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write all three reports from one input snapshot and return the manifest of tables written.

    Output is staged in ``<output>/_unfinished`` and promoted to ``<output>/reports`` once the
    manifest is written. Rerunning with the same arguments resumes an interrupted run, reusing the
    snapshot and skipping completed reports.
    """
    options = {"date_order": date_order, "part_length": part_length}
    reports = {
        "syos": Report(SYOS, cutoff, **options),
        "outros": Report(OTHER_EQUIPMENT, cutoff, with_prefix=True, **options),
        "unregistered": Report(SYOS, unregistered_orders=True, **options),
    }
    output_dir = output_folder(spark, output)
    run_dir = output_dir / "_unfinished"
    recon = reconcile(spark, source)
    df = _get_or_create_report_rows(
        recon, run_dir, f"{recon.tables.path('shipment_stage')} {cutoff} {options}"
    )
    remaining = {
        name: report
        for name, report in reports.items()
        if not (run_dir / name).exists()
    }
    run_concurrently(
        spark,
        (partial(r.write, df.filter(n), run_dir / n) for n, r in remaining.items()),
    )

    manifest_df = union_all(
        read_manifest(run_dir / n).withColumn("report", F.lit(n)) for n in reports
    )
    manifest_df = manifest_df.select("report", "position", "table_name", "row_count")
    publish(manifest_df, run_dir / "manifest")
    promote_folder(run_dir, output_dir / "reports")
    return spark.read.schema(manifest_df.schema).parquet(
        (output_dir / "reports/manifest").path
    )


def _get_or_create_report_rows(
    recon: Reconciliation, run_dir: Location, settings: str
) -> DataFrame:
    """Return the run's input snapshot, starting a new run unless the saved settings match."""
    settings_file = run_dir / "_settings"
    if not (settings_file.exists() and settings_file.read_text() == settings):
        with replacing(run_dir) as staging_dir:
            standard_report_rows(recon).write.parquet((staging_dir / "rows").path)
            (staging_dir / settings_file.name).create_text(settings)
    return recon.spark.read.parquet((run_dir / "rows").path)
