"""Incrementally update stored pair statuses without a full reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtally.operators.ledger import Ledger, with_status
from coldtally.operators.reconcile import reconcile
from coldtally.sources.tables import Source
from coldtally.storage.keyed import BATCH_ORDER, KeyedTable, as_changes
from coldtally.storage.scratch import output_folder, pin
from coldtally.vocabulary import PAIR_KEYS


def incremental_reconcile(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Apply both feeds to ``<output>/statuses`` and list the pairs that differ from the extracts.

    The first run initializes the statuses from the extracts. Every run merges only statuses that
    differ from the stored ones, so the feeds may be full, overlapping or incremental.
    """
    recon = reconcile(spark, source)
    output_dir = output_folder(spark, output)
    ledger = Ledger(
        recon.tables, output_dir / "ledger", recon.main_rows().drop("delivery_time")
    )
    initial_statuses = with_status(
        ledger.shipments.extract(), ledger.registrations.extract()
    )
    initial_statuses = initial_statuses.select(*PAIR_KEYS, "status")
    statuses = KeyedTable(output_dir / "statuses", PAIR_KEYS, BATCH_ORDER)
    statuses.create(as_changes(initial_statuses, 0), initial_statuses)

    # An interrupted run may leave the ledger a batch ahead; finish it before applying the feeds.
    next_ledger_batch = max(
        ledger.shipments.next_batch, ledger.registrations.next_batch
    )
    for batch_id in range(statuses.next_batch, next_ledger_batch + 1):
        feeds = recon.tables["stage_changes"], recon.tables["registry_changes"]
        recomputed = ledger.apply(*feeds, batch_id)
        recomputed = pin(recomputed.select(*PAIR_KEYS, "status"))
        updates = _diff_statuses(
            statuses.read(only=recomputed.select(*PAIR_KEYS)), recomputed
        )
        updates = updates.select(*PAIR_KEYS, F.col("new_status").alias("status"))
        statuses.merge(
            as_changes(updates, batch_id, deleted=F.isnull("status")), batch_id
        )

    return _diff_statuses(statuses.extract(), statuses.changes())


def _diff_statuses(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return pairs in ``new`` whose status differs from ``old``; absent pairs have null status."""
    before = old.select(*PAIR_KEYS, F.col("status").alias("old_status"))
    after = new.select(*PAIR_KEYS, F.col("status").alias("new_status"))
    return before.join(after, PAIR_KEYS, "right").filter(
        ~F.equal_null("old_status", "new_status")
    )
