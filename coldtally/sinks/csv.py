"""Spreadsheet-compatible CSV: semicolon-delimited, UTF-8 with a byte order mark, and a header."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from coldtally.storage.paths import Location

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

#: Multiline CSV files are not splittable on read, so each file is capped to fit on one sheet.
ROWS_PER_FILE = 1_000_000

# Escape quotes by doubling them rather than with a backslash, and preserve surrounding whitespace.
_DIALECT = {
    "sep": ";",
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, folder: Location) -> None:
    """Write CSV files to a new folder. Nulls and empty strings both become empty fields."""
    first_column, *other_columns = rows.columns
    # Every file starts with the header, so prefixing the first column name gives each file a BOM.
    bom_df = rows.toDF(BYTE_ORDER_MARK + first_column, *other_columns)
    options = {**_DIALECT, "emptyValue": "", "maxRecordsPerFile": ROWS_PER_FILE}
    bom_df.write.options(**options).csv(folder.path)


def read_csv(folder: Location, columns: Sequence[str]) -> DataFrame:
    """Read ``write_csv`` output as the given string columns; empty fields become empty strings."""
    schema = StructType([StructField(name, StringType()) for name in columns])
    reader = folder.spark.read.schema(schema).options(
        **_DIALECT, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(folder.path).fillna("")
