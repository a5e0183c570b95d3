"""Helpers for collecting results and comparing them regardless of row order."""

import re
from pathlib import Path
from xml.etree import ElementTree
from zipfile import ZipFile

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from coldtally.definitions import get_reference_sql, build_standalone_sql
from coldtally.operators.grouping import create_literal_df
from coldtally.sources.schemas import SCHEMAS


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples, in the same order as ``sorted_rows``."""
    return sorted(map(tuple, rows), key=_sort_key)


def sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, selecting only ``columns`` if given."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def evaluate(
    spark: SparkSession, expression: Column, values: list, dtype: str = "string"
) -> list:
    """Evaluate the expression on a ``value`` column built from ``values``, preserving order."""
    df = create_literal_df(spark, [(value,) for value in values], f"value {dtype}")
    return df.select(expression).toArrow().column(0).to_pylist()


def run_sql(source: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB over the tables in ``source``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(source, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def truth(source: str, query: str) -> list[tuple]:
    """Run a query that may reference the shared SQL definitions and return its sorted rows."""
    return sorted_rows(run_sql(source, build_standalone_sql(query)))


def run_reference_sql(source: str, job, name: str) -> list[tuple]:
    """Run the named SQL file from the job's directory and return its sorted rows."""
    return sorted_rows(run_sql(source, get_reference_sql(job, name)))


def assert_results_equal(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, comparing floats with a tolerance."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(
        sorted_rows(actual), sorted_rows(expected), strict=True
    ):
        if row != expected_row:
            assert row == tuple(
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in expected_row
            )


def assert_matches_sql(job, spark: SparkSession, source: str, **parameters) -> None:
    """Run the job and assert that its result matches that of its reference SQL."""
    assert_results_equal(
        job(spark, source, **parameters), run_sql(source, get_reference_sql(job))
    )


def physical_plan(df: DataFrame) -> str:
    """Return the current physical plan, which is final once an action has run on ``df``."""
    return df._jdf.queryExecution().executedPlan().toString()


def open_workbook(path: Path) -> dict[str, list[list]]:
    """Read a workbook's sheets in order, resolving OOXML relationships as Excel would."""

    def resolve_part(
        archive: ZipFile, rels_path: str, rel_id: str
    ) -> ElementTree.Element:
        rel = ElementTree.fromstring(archive.read(rels_path)).find(f"*[@Id='{rel_id}']")
        assert (
            f'PartName="{rel.get("Target")}"'
            in archive.read("[Content_Types].xml").decode()
        )
        return ElementTree.fromstring(archive.read(rel.get("Target").lstrip("/")))

    def parse_cell(cell: ElementTree.Element) -> str | int:
        escaped_text = "".join(cell.itertext())
        text = re.sub(
            "_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), escaped_text
        )
        return text if cell.get("t") == "inlineStr" else int(text)

    sheets = {}
    with ZipFile(path) as archive:
        assert archive.testzip() is None
        for sheet in resolve_part(archive, "_rels/.rels", "rId1").iterfind(
            ".//{*}sheet"
        ):
            rel_id = next(text for key, text in sheet.items() if key.endswith("}id"))
            rows = resolve_part(archive, "xl/_rels/workbook.xml.rels", rel_id).iterfind(
                ".//{*}row"
            )
            sheets[sheet.get("name")] = [
                [parse_cell(cell) for cell in row] for row in rows
            ]
    return sheets
