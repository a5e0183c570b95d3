"""Detect Parquet files with missing columns, on the executors so it scales to any number of files.

Spark reads a missing column the same as a stored null, unless the field declares an existence
default. A file is therefore missing the column if it has nulls without the default and none with it.
That check scans the column, so it only runs on columns where the default appears: filtering on an
out-of-range sentinel lets predicate pushdown skip valid files using their footer statistics.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from coldtally.operators.joins import union_all

# A sentinel for each type, greater than any real value.
_SENTINEL_VALUES = {
    "string": "'\U0010ffff\U0010ffff'",
    "int": f"{2**31 - 1}",
    "bigint": f"{2**63 - 1}L",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-31 23:59:59.999999'",
}


def find_file_missing_column(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> Row | None:
    """Return a non-empty ``file`` under ``path`` and a ``column`` it is missing, or None."""

    def scan_files(name: str, default: str | None, condition: str) -> DataFrame:
        schema = StructType.fromDDL(f"{name} {column_types[name]}")
        schema[name].metadata = {"EXISTS_DEFAULT": default} if default else {}
        df = spark.read.schema(schema).parquet(path).filter(f"{name} {condition}")
        return df.selectExpr("_metadata.file_path AS file", f"'{name}' AS column")

    def find_files_without_column(name: str) -> DataFrame:
        default = _SENTINEL_VALUES.get(column_types[name], "true")
        return scan_files(name, None, "IS NULL").subtract(
            scan_files(name, default, "IS NULL")
        )

    def find_candidate_files(name: str) -> DataFrame:
        default = _SENTINEL_VALUES.get(column_types[name])
        return scan_files(name, default, f"= {default}" if default else "IS NULL")

    candidate_columns = (
        union_all(map(find_candidate_files, column_types))
        .select("column")
        .distinct()
        .collect()
    )
    return (
        union_all(
            find_files_without_column(row.column) for row in candidate_columns
        ).first()
        if candidate_columns
        else None
    )
