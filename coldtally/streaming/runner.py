"""Helpers to read input tables as streams and run them with the ``availableNow`` trigger."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from coldtally.session import STATE_SETTINGS
from coldtally.sources.schemas import SCHEMAS
from coldtally.sources.tables import Tables
from coldtally.storage.keyed import BATCH_ORDER, KeyedTable, as_changes
from coldtally.storage.paths import Location, replacing

#: Target number of micro-batches for the backlog, subject to ``MAX_FILES_PER_BATCH``.
BATCHES = 3
MAX_FILES_PER_BATCH = 2_000


def read_stream(
    tables: Tables, name: str, folder: Location, batches: int = BATCHES
) -> DataFrame:
    """Read a table as a stream with its declared schema.

    A folder is streamed in place, so files added later are picked up. A single file or a DataFrame
    cannot be streamed directly, so it is staged once as files under ``<folder>/inbox``.
    """
    spark = tables.spark
    df = tables[name]
    path = tables.path(name)
    input_folder = folder / "inbox" / name
    if path and Location(spark, path).is_folder():
        input_folder = Location(spark, path)
    elif not input_folder.exists():
        with replacing(input_folder) as staging:
            df.write.option("maxRecordsPerFile", -(-df.count() // batches)).parquet(
                staging.path
            )

    max_files = min(max(input_folder.file_count() // batches, 1), MAX_FILES_PER_BATCH)
    reader = spark.readStream.schema(SCHEMAS[name].ddl).option(
        "maxFilesPerTrigger", max_files
    )
    return reader.parquet(input_folder.path)


def run_available_now(writer: DataStreamWriter, folder: Location) -> None:
    """Process all data available at query start, resuming from the checkpoint in ``folder``.

    Defaults to a disk-backed state store unless the session already configures one.
    """
    for name, value in STATE_SETTINGS.items():
        folder.spark.conf.set(name, folder.spark.conf.get(name, value))
    checkpointed = writer.option("checkpointLocation", (folder / "checkpoint").path)
    checkpointed.trigger(availableNow=True).start().awaitTermination()


def for_each_batch(
    stream: DataFrame, folder: Location, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``process_batch`` with the new or updated rows and ID of each available micro-batch.

    After an interruption, the last batch is replayed with the same rows and ID.
    """
    run_available_now(
        stream.writeStream.outputMode("update").foreachBatch(process_batch), folder
    )


def upsert_stream(
    updates: DataFrame, keys: Sequence[str], folder: Location, name: str
) -> DataFrame:
    """Upsert a streaming aggregation's output into the table ``name`` and return that table."""
    table = KeyedTable(folder / name, keys, BATCH_ORDER).create(as_changes(updates, 0))

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < table.next_batch:
            # This batch is already merged, but it must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
        table.merge(as_changes(batch_df, batch_id), batch_id)

    for_each_batch(updates, folder, upsert)
    return table.read()
