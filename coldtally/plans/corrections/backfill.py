"""Backfill missing registry items for pending loggers."""

from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtally import defaults
from coldtally.functions.times import timestamp_ntz_literal
from coldtally.operators.joins import lookup_join, union_all
from coldtally.operators.reconcile import Reconciliation
from coldtally.operators.windows import SplitWindow
from coldtally.sources.tables import Source, Tables
from coldtally.storage.appended import AppendOnlyTable
from coldtally.storage.scratch import output_folder, pin
from coldtally.vocabulary import PAIR_KEYS

#: Minimum size of the unused id range from which new ids are allocated.
_ID_HEADROOM = 2**48


def registration_backfill(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = defaults.AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Register pending pairs with a known order and device, and report what the rest are missing.

    Items are appended to ``<output>/registry_items``, a copy of the registry table created on the
    first run. Pairs are reconciled against that copy, so a rerun inserts nothing.
    """
    tables = Tables.of(spark, source)
    target_table = AppendOnlyTable(output_folder(spark, output) / "registry_items")
    if not target_table.exists:
        target_table.append(tables["registry_items"])
    items = target_table.read()
    recon = Reconciliation(spark, tables.replace(registry_items=items))

    pairs = recon.pending_pairs().select(*PAIR_KEYS)
    lookups = recon.registry.orders, recon.registry.devices
    for lookup, key, foreign_key in zip(
        lookups, PAIR_KEYS, ("fk_order", "fk_device"), strict=True
    ):
        min_ids = lookup.groupBy(key).agg(F.min(foreign_key).alias(foreign_key))
        pairs = lookup_join(pairs, min_ids, [key], hot=recon.hot_keys)
    missing_order = F.isnull("fk_order")
    missing_device = F.isnull("fk_device")
    outcome = (
        F.when(missing_order & missing_device, "needs_both")
        .when(missing_order, "needs_order")
        .when(missing_device, "needs_device")
        .otherwise("inserted")
    )
    pairs = pin(pairs.withColumn("outcome", outcome))

    is_insertable = F.col("outcome") == "inserted"
    numbered = SplitWindow(pairs.filter(is_insertable), (), PAIR_KEYS).row_number(
        "new_item_id"
    )
    inserted = numbered.withColumn(
        "new_item_id", F.col("new_item_id") + _find_id_offset(items)
    )
    new_items = inserted.withColumns(
        {"id": F.col("new_item_id"), "included_at": timestamp_ntz_literal(as_of)}
    )
    target_table.append(new_items.select(items.columns))
    return union_all([inserted, pairs.filter(~is_insertable)])


def _find_id_offset(items: DataFrame) -> int:
    """Return the maximum id, or the start of an unused range if that is near the bigint limit."""
    max_id = items.agg(F.max("id")).first()[0] or 0
    if max_id < 2**63 - _ID_HEADROOM:
        return max_id
    used_blocks = {
        row[0]
        for row in items.selectExpr(f"id div {_ID_HEADROOM}").distinct().collect()
    }
    return next(block for block in count() if block not in used_blocks) * _ID_HEADROOM
