"""Report output: Parquet tables, a workbook, CSV files and a manifest in one folder."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtally.operators.grouping import create_literal_df
from coldtally.operators.joins import union_all
from coldtally.operators.tasks import run_concurrently
from coldtally.sinks.csv import write_csv
from coldtally.sinks.spreadsheet_xml import SHEET_ROWS
from coldtally.sinks.workbook import NamedTable, workbook_file_names, write_workbooks
from coldtally.storage.paths import Location

#: Lower and upper bounds on the target lines per file when partitioning a table across cores.
FEWEST_LINES, MOST_LINES = 20_000, 1_000_000

_MANIFEST_SCHEMA = "position int, table_name string, folder string, row_count bigint, workbooks array<string>"


def write_report(
    tables: Sequence[NamedTable],
    folder: Location,
    stem: str,
    csv_folders: Mapping[str, str],
) -> None:
    """Write a report to a new folder. Each table's line numbers start at 1.

    Every table is written as sorted Parquet under ``tables`` and as a sheet of
    ``workbook/<stem>.xlsx``. ``csv_folders`` maps table names to folders under ``csv``. These are
    the large tables, so they are sorted once and cached for all three formats. The manifest is
    written last.
    """
    last_lines = _aggregate_per_table(
        [table.rows.select("line") for table in tables], F.max("line")
    )
    included = [
        (table, last_line)
        for table, last_line in zip(tables, last_lines)
        if last_line or not table.optional
    ]
    csv_tables = {
        table.name: _partition_by_line(table, last_line)
        for table, last_line in included
        if table.name in csv_folders
    }
    sheets = [csv_tables.get(table.name, table) for table, _ in included]
    cached_dfs = [table.rows.persist() for table in csv_tables.values()]
    csv_dfs = {name: table.titled(table.rows) for name, table in csv_tables.items()}
    write_tasks = [
        partial(
            write_workbooks, sheets, folder / "workbook", stem, sheet_rows=SHEET_ROWS
        ),
        *(
            partial(write_csv, csv_dfs[name], folder / "csv" / subfolder)
            for name, subfolder in csv_folders.items()
        ),
        partial(
            _write_tables,
            sheets,
            [last_line for _, last_line in included],
            folder,
            stem,
        ),
    ]
    try:
        *_, manifest_df = run_concurrently(folder.spark, write_tasks)
    finally:
        for df in cached_dfs:
            df.unpersist()
    manifest_df.write.parquet((folder / "manifest").path)


def read_manifest(folder: Location) -> DataFrame:
    """Read the report's ordered list of tables, with folders, read-back row counts and workbooks."""
    return folder.spark.read.schema(_MANIFEST_SCHEMA).parquet(
        (folder / "manifest").path
    )


def _write_tables(
    tables: Sequence[NamedTable], last_lines: Sequence[int], folder: Location, stem: str
) -> DataFrame:
    """Write the tables as sorted Parquet and return their manifest."""

    def write_table(table: NamedTable, last_line: int, subfolder: str) -> DataFrame:
        sorted_table = (
            table if table.is_sorted else _partition_by_line(table, last_line)
        )
        return (folder / subfolder).store(table.titled(sorted_table.rows))

    positions = range(1, len(tables) + 1)
    names = [table.name for table in tables]
    subfolders = [
        f"tables/{position:02d}_{re.sub('[^a-z0-9]+', '_', name.lower())}"
        for position, name in zip(positions, names, strict=True)
    ]
    write_tasks = (
        partial(write_table, *args)
        for args in zip(tables, last_lines, subfolders, strict=True)
    )
    written_dfs = run_concurrently(folder.spark, write_tasks)
    row_counts = _aggregate_per_table([df.select() for df in written_dfs], F.count("*"))
    workbook_names = [
        workbook_file_names(stem, count, SHEET_ROWS) for count in row_counts
    ]
    entries = list(
        zip(positions, names, subfolders, row_counts, workbook_names, strict=True)
    )
    return create_literal_df(folder.spark, entries, _MANIFEST_SCHEMA).coalesce(1)


def _aggregate_per_table(tables: Sequence[DataFrame], agg_expr: Column) -> list[int]:
    """Compute one aggregate per table in a single job, returning 0 for empty tables."""
    union_df = union_all(
        df.withColumn("_table", F.lit(i)) for i, df in enumerate(tables)
    )
    aggregates = dict(union_df.groupBy("_table").agg(agg_expr).collect())
    return [aggregates.get(i, 0) for i in range(len(tables))]


def _partition_by_line(table: NamedTable, last_line: int) -> NamedTable:
    """Range-partition and sort the table. Partition IDs come from line numbers to avoid sampling."""
    lines_per_core = (
        last_line // table.rows.sparkSession.sparkContext.defaultParallelism + 1
    )
    partition_size = min(max(lines_per_core, FEWEST_LINES), MOST_LINES)
    df = table.rows.repartitionById(
        last_line // partition_size + 1, F.expr(f"int(line div {partition_size})")
    )
    if last_line < partition_size and len(table.rows.inputFiles()) == 1:
        df = table.rows.coalesce(1)
    return replace(table, rows=df.sortWithinPartitions("line"), is_sorted=True)
