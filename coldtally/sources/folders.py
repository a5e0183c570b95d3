"""Read raw saved pages and uploaded files from storage into their input table schemas.

The site ID is parsed from ``site_<id>`` in the file path and defaults to 0.
Each file is read by a single task, so parallelism scales with the number of files.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtally.functions.text import extract_site_from_path
from coldtally.functions.times import timestamp_ntz_literal
from coldtally.storage.paths import Location


def _read_files(spark: SparkSession, folder: str, glob_pattern: str) -> DataFrame:
    options = {"pathGlobFilter": glob_pattern, "recursiveFileLookup": True}
    reader = spark.read.format("binaryFile").options(**options)
    derived_columns = {
        "site_id": F.zeroifnull(extract_site_from_path("path")),
        "text": F.make_valid_utf8(F.col("content").cast("string")),
    }
    return reader.load(folder).withColumns(derived_columns)


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``.html`` files as ``dashboard_pages``, with modification time (UTC) as ``saved_at``."""
    since_epoch = F.make_dt_interval(secs=F.lit(0.001)) * F.unix_millis(
        "modificationTime"
    )
    return _read_files(spark, folder, "*.html").select(
        F.xxhash64("path").alias("page_id"),
        "site_id",
        (timestamp_ntz_literal(date(1970, 1, 1)) + since_epoch).alias("saved_at"),
        F.col("text").alias("html"),
    )


def read_upload_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.csv`` files under a folder as ``stage_uploads``, one row per line.

    ``file_name`` is the file's path relative to the folder.
    """
    relative_path = F.replace("path", F.lit(f"{Location(spark, folder).absolute}/"))
    lines = F.split(F.regexp_replace("text", r"\r?\n\z", ""), r"\r?\n")
    return (
        _read_files(spark, folder, "*.csv")
        .select("path", "site_id", F.posexplode(lines).alias("index", "line_text"))
        .select(
            F.xxhash64("path", "index", "line_text").alias("line_id"),
            "site_id",
            relative_path.alias("file_name"),
            (F.col("index") + 1).alias("line_no"),
            "line_text",
        )
    )
