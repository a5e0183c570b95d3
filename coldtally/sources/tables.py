"""Load input tables and validate them against their declared schemas."""

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession

from coldtally.sources.footers import find_file_missing_column
from coldtally.sources.schemas import SCHEMAS
from coldtally.storage.paths import Location

#: Maximum number of rows in a settings table, such as the label rules.
MAX_SETTINGS_ROWS = 10_000


class SourceError(ValueError):
    """Raised when an input table is missing or fails validation."""


class Tables:
    """The input tables of a run, keyed by name.

    Each table is read from ``<folder>/<name>.parquet`` (a file or folder) unless it is supplied in
    ``frames``, which lets jobs run on database or catalog tables. ``reconciled`` is the folder with
    the output of ``reconcile_load`` for these tables, so jobs do not have to recompute it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | os.PathLike | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        reconciled: str | None = None,
    ):
        self.spark = spark
        self.reconciled = reconciled
        self._folder = folder
        self._supplied = dict(frames or {})
        self._checked: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, source: "Source") -> "Tables":
        """Resolve a job's ``source`` argument to a ``Tables`` instance."""
        return source if isinstance(source, Tables) else cls(spark, source)

    def replace(self, **frames: DataFrame) -> "Tables":
        """Return a copy with the named tables overridden by the given DataFrames."""
        return Tables(
            self.spark, self._folder, {**self._supplied, **frames}, self.reconciled
        )

    def path(self, name: str) -> str | None:
        """Return the table's storage path, or None if it is not read from the folder."""
        if name in self._supplied or self._folder is None:
            return None
        return f"{os.fspath(self._folder).rstrip('/')}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._checked:
            path = self.path(name)
            if not path and name not in self._supplied:
                raise SourceError(
                    f"table {name} was not supplied and there is no folder to read"
                )
            df = (
                self._read(name, path)
                if path
                else conform_to_schema(self._supplied[name], name)
            )
            self._checked[name] = df
        return self._checked[name]

    def _read(self, name: str, path: str) -> DataFrame:
        """Read a table and validate required columns, since Spark reads missing ones as null."""
        schema = SCHEMAS[name]
        df = self.spark.read.schema(schema.ddl).parquet(path)
        footer_columns, is_single_file = Location(self.spark, path).parquet_columns()
        if footer_columns and not set(schema.required) <= set(footer_columns):
            # A single footer is not conclusive: partition columns are stored in folder names.
            _require_columns(self.spark.read.parquet(path, mergeSchema=True), name)
        if footer_columns and not is_single_file:
            required_types = {
                column: schema.columns[column] for column in schema.required
            }
            if violation := find_file_missing_column(self.spark, path, required_types):
                raise SourceError(
                    f"table {name} lacks required column {violation.column} in {violation.file}"
                )
        return df

    def settings(self, name: str) -> list[Row]:
        """Collect a small settings table to the driver for inlining into a job's expressions."""
        rows = self[name].limit(MAX_SETTINGS_ROWS + 1).collect()
        if len(rows) > MAX_SETTINGS_ROWS:
            raise SourceError(
                f"table {name} has more than {MAX_SETTINGS_ROWS} settings"
            )
        return rows


#: The input to every job: a folder of Parquet tables or a ``Tables`` instance.
Source = str | os.PathLike | Tables


def _require_columns(rows: DataFrame, name: str) -> None:
    actual_columns = {column.lower() for column in rows.columns}
    if missing_columns := [
        column for column in SCHEMAS[name].required if column not in actual_columns
    ]:
        raise SourceError(
            f"table {name} lacks required column(s): {', '.join(missing_columns)}"
        )


def conform_to_schema(rows: DataFrame, name: str) -> DataFrame:
    """Cast rows to the declared schema of table ``name``; raise if required columns are missing."""
    _require_columns(rows, name)
    schema = SCHEMAS[name]
    actual_columns = {column.lower() for column in rows.columns}
    return rows.selectExpr(
        *(
            f"CAST({column if column in actual_columns else 'NULL'} AS {data_type}) AS {column}"
            for column, data_type in schema.columns.items()
        )
    )
