"""Distributed XLSX workbook writer.

Rows are rendered and compressed in blocks, in parallel within and across sheets. The task that
assembles a workbook only copies those blocks from the spool into the archive.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtally.operators.joins import union_all
from coldtally.operators.tasks import repartition_and_sort, map_rows
from coldtally.sinks import spreadsheet_xml as xml
from coldtally.sinks.files import (
    SPOOLED,
    TaskFolder,
    open_file,
    spread_out,
    task_folder,
)
from coldtally.sinks.zip_blocks import Block, ZipWriter, deflate
from coldtally.storage.paths import Location
from coldtally.storage.scratch import pin

#: Number of rows per compression block.
BLOCK_ROWS = 4_096

_SHEET_SCHEMA = "file_name string, sheet_no int, part int"
_BLOCK_SCHEMA = f"{SPOOLED}, size bigint, crc bigint, shift bigint"
_MAX_SHEET_NAME = 31


@dataclass(frozen=True)
class NamedTable:
    """An output table with its display name and column headers.

    ``rows`` is ordered by its ``line`` column, which must be positive and unique within a workbook.
    ``headers`` maps output columns to their display names. An ``optional`` table is omitted when
    empty. ``is_sorted`` means that each partition holds a contiguous, sorted range of lines.
    """

    name: str
    rows: DataFrame
    headers: Mapping[str, str]
    optional: bool = False
    is_sorted: bool = False

    def titled(self, df: DataFrame) -> DataFrame:
        """Select the output columns and rename them to their display names."""
        return df.select(*self.headers).toDF(*self.headers.values())


def write_workbooks(
    tables: Sequence[NamedTable],
    folder: Location,
    stem: Column | str,
    in_volumes: bool = True,
    sheet_rows: int = xml.SHEET_ROWS,
    always: DataFrame | None = None,
) -> DataFrame:
    """Write ``<stem>.xlsx`` with one sheet per table; a Column ``stem`` writes one file per value.

    Rows beyond ``sheet_rows`` overflow into ``<stem>_2.xlsx`` and so on, keeping each workbook small
    enough to open. If ``in_volumes`` is false, they overflow into extra sheets of the same file.
    A file is written even without data for a string stem, or for the stem of any row in ``always``.

    Returns one row per written sheet: ``file_name``, ``sheet_no`` (1-based table position),
    ``part`` (0-based) and ``place`` (1-based sheet position in the workbook).
    """
    stem_col = F.lit(stem).alias("stem")
    dfs_by_is_sorted = {True: [], False: []}
    for sheet_no, table in enumerate(tables, 1):
        dfs_by_is_sorted[table.is_sorted].append(
            _sheet_cells(table, sheet_no, stem_col)
        )
    if isinstance(stem, str):
        always = folder.spark.range(1, numPartitions=1)
    if always is not None:
        # A placeholder row with a null line renders no cells but ensures the file is written.
        placeholder_df = always.withColumn("line", F.lit(None).cast("bigint"))
        dfs_by_is_sorted[False].append(
            _sheet_cells(NamedTable("", placeholder_df, {"line": ""}), 1, stem_col)
        )

    overflow_index = F.expr(f"int(zeroifnull((line - 1) div {sheet_rows}))")
    file_index, part = (
        (overflow_index, F.lit(0)) if in_volumes else (F.lit(0), overflow_index)
    )
    file_name = F.concat(
        F.concat_ws("_", "stem", F.when(file_index > 0, file_index + 1)), F.lit(".xlsx")
    )
    sheet_keys = ["file_name", "sheet_no", "part"]
    row_xml = xml.row_xml(max(len(table.headers) for table in tables))
    xml_col = F.when(F.isnull("line"), "").otherwise(row_xml).alias("xml")

    def render_rows(is_sorted: bool) -> DataFrame:
        cells_df = union_all(dfs_by_is_sorted[is_sorted]).withColumns(
            {"file_name": file_name, "part": part}
        )
        cells_df = (
            cells_df
            if is_sorted
            else repartition_and_sort(cells_df, [*sheet_keys, "block"], ["line"])
        )
        block_key = F.concat_ws("/", *sheet_keys, "block").alias("block")
        return cells_df.select(*sheet_keys, "line", block_key, xml_col)

    layout = [
        (
            table.name,
            deflate(xml.sheet_start(table.headers.values()).encode()),
            table.optional,
        )
        for table in tables
    ]
    rendered_df = union_all(
        render_rows(is_sorted)
        for is_sorted in dfs_by_is_sorted
        if dfs_by_is_sorted[is_sorted]
    )
    with task_folder(folder) as target:
        blocks_df = rendered_df.mapInArrow(
            partial(_compress_blocks, target),
            f"{_SHEET_SCHEMA}, line bigint, {_BLOCK_SCHEMA}",
        )
        blocks_df = repartition_and_sort(
            blocks_df, sheet_keys[:1], [*sheet_keys[1:], "line"]
        )
        return pin(
            map_rows(
                blocks_df,
                partial(_assemble_workbooks, layout, target),
                f"{_SHEET_SCHEMA}, place int",
            )
        )


def workbook_file_names(
    stem: str, last_line: int, sheet_rows: int = xml.SHEET_ROWS
) -> list[str]:
    """Return the names of the files that ``write_workbooks`` splits a table across."""
    overflow_numbers = range(2, (last_line - 1) // sheet_rows + 2)
    return [f"{stem}.xlsx", *(f"{stem}_{number}.xlsx" for number in overflow_numbers)]


def measure_sheets(sheets: DataFrame, folder: Location) -> DataFrame:
    """Read back the sheets returned by ``write_workbooks`` in parallel, failing on corrupt data.

    Adds each sheet's ``sheet_name``, ``row_count`` (excluding the header) and ``total`` (the sum of
    its numeric cells).
    """
    return map_rows(
        spread_out(sheets, "file_name", "part").sortWithinPartitions("file_name"),
        partial(_measure_sheets, folder.absolute),
        f"{_SHEET_SCHEMA}, sheet_name string, row_count bigint, total bigint",
    )


def _sheet_cells(table: NamedTable, sheet_no: int, stem: Column) -> DataFrame:
    schema = table.rows.schema
    position_cols = (
        F.expr(f"{sheet_no} AS sheet_no"),
        F.expr(f"line div {BLOCK_ROWS} AS block"),
        "line",
    )
    return table.rows.select(
        stem,
        *position_cols,
        *xml.build_cell_columns([schema[name] for name in table.headers]),
    )


def _compress_blocks(
    target: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compress and spool each run of rows sharing a block key, using its first line as sort key."""
    for batch in batches:
        boundaries = [0, *pc.run_end_encode(batch["block"]).run_ends.to_pylist()]
        runs = pc.binary_join(
            pa.ListArray.from_arrays(boundaries, batch["xml"].cast(pa.string())), ""
        )
        blocks, payloads = zip(*(deflate(memoryview(run.as_buffer())) for run in runs))
        spools, offsets, _ = zip(*target.spool(payloads))
        first_rows = batch.drop_columns(["block", "xml"]).take(boundaries[:-1])
        column_names = [*first_rows.schema.names, "spool", "offset", *Block._fields]
        yield pa.record_batch(
            [*first_rows.columns, spools, offsets, *zip(*blocks)], column_names
        )


def _iter_sheets(layout: list[tuple], blocks: Iterator[tuple]) -> Iterator[tuple]:
    """Yield (sheet_no, part, blocks) per sheet, including sheets for empty non-optional tables."""
    sheet_groups = groupby(blocks, itemgetter(1, 2))
    sheet_key, sheet_blocks = next(sheet_groups)
    for sheet_no, (_, _, optional) in enumerate(layout, 1):
        if sheet_key[0] != sheet_no and not optional:
            yield sheet_no, 0, []
        while sheet_key[0] == sheet_no:
            yield *sheet_key, [row[4:] for row in sheet_blocks]
            sheet_key, sheet_blocks = next(sheet_groups, ((None, None), None))


def _assemble_workbooks(
    layout: list[tuple], target: TaskFolder, blocks: Iterator[tuple]
) -> Iterator[tuple]:
    footer_block, footer_payload = deflate(xml.SHEET_END.encode())
    for file_name, file_blocks in groupby(blocks, itemgetter(0)):
        with target.create(file_name) as stream:
            archive, sheet_names = ZipWriter(stream), []
            for sheet_no, part, spooled_blocks in _iter_sheets(layout, file_blocks):
                table_name, (header_block, header_payload), _ = layout[sheet_no - 1]
                suffix = f" ({part + 1})" if part else ""
                sheet_names.append(table_name[: _MAX_SHEET_NAME - len(suffix)] + suffix)
                payloads = chain(
                    [header_payload],
                    target.fetch(row[:3] for row in spooled_blocks),
                    [footer_payload],
                )
                data_blocks = (Block(*row[2:]) for row in spooled_blocks)
                archive.add(
                    xml.sheet_entry(len(sheet_names)),
                    [header_block, *data_blocks, footer_block],
                    payloads,
                )
                yield file_name, sheet_no, part, len(sheet_names)
            for entry_name, entry_xml in xml.index_entries(sheet_names).items():
                block, payload = deflate(entry_xml.encode())
                archive.add(entry_name, [block], [payload])
            archive.finish()


def _measure_sheets(folder_uri: str, sheets: Iterator[tuple]) -> Iterator[tuple]:
    for file_name, file_sheets in groupby(sheets, itemgetter(0)):
        with open_file(folder_uri, file_name) as file, ZipFile(file) as archive:
            sheet_names = xml.sheet_names(archive.read(xml.INDEX_ENTRY))
            for _, sheet_no, part, position in file_sheets:
                with archive.open(xml.sheet_entry(position)) as entry:
                    yield file_name, sheet_no, part, sheet_names[
                        position - 1
                    ], *xml.measure_sheet(entry)
