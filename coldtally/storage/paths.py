"""Hadoop file system paths and safe replacement of output folders."""

import os
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from functools import cached_property
from itertools import islice

from pyspark.sql import DataFrame, SparkSession


def unique_name(prefix: str) -> str:
    """Generate a name that is unique across runs and sorts chronologically."""
    return f"{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class Location:
    """A file or folder accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def __fspath__(self) -> str:
        return self.path

    def __repr__(self) -> str:
        return self.path

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        return Location(self.spark, self.absolute.rpartition("/")[0])

    @property
    def absolute(self) -> str:
        """The fully qualified path, including its scheme, which resolves the same on every node."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return self._file_system.getFileStatus(self._hadoop_path).isDirectory()

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def file_count(self) -> int:
        """Count the files in the folder recursively."""
        return self._file_system.getContentSummary(self._hadoop_path).getFileCount()

    def parquet_columns(self) -> tuple[list[str], bool]:
        """Return one data file's column names, if any, and whether there is at most one file."""
        files = list(islice(self._data_files(), 2))
        if not files:
            return [], True
        input_file_cls = getattr(
            self.spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        )
        reader_cls = getattr(
            self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        input_file = input_file_cls.fromStatus(files[0], self._file_system.getConf())
        with closing(reader_cls.open(input_file)) as reader:
            schema = reader.getFileMetaData().getSchema()
        return [schema.getFieldName(n) for n in range(schema.getFieldCount())], len(
            files
        ) == 1

    def _data_files(self) -> Iterator:
        root = self.absolute
        files = self._file_system.listFiles(self._hadoop_path, True)
        while files.hasNext():
            file = files.next()
            relative_path = file.getPath().toString().removeprefix(root)
            if (
                file.getLen()
                and "/_" not in relative_path
                and "/." not in relative_path
            ):
                yield file

    def make(self) -> "Location":
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, raising if it already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        target.parent.make()
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically."""
        temp_file = self.parent / unique_name("_draft")
        with closing(self._file_system.create(temp_file._hadoop_path, False)) as stream:
            stream.write(text.encode())
        temp_file.move_to(self)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to this path as a new Parquet table and read it back."""
        df.write.parquet(self.path)
        return self.spark.read.schema(df.schema).parquet(self.path)


class OwnedFolder(Location):
    """A uniquely named folder created by this run. A run may delete only these folders."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, (parent / unique_name(prefix)).path)

    def discard(self) -> None:
        self._file_system.delete(self._hadoop_path, True)


def promote_folder(staging: Location, target: Location) -> None:
    """Move a completed folder to ``target``, archiving any existing one under ``_previous``."""
    if target.exists():
        target.move_to(target.parent / "_previous" / unique_name(target.name))
    staging.move_to(target)


@contextmanager
def replacing(target: Location) -> Iterator[Location]:
    """Yield a staging folder that replaces ``target`` if the block succeeds.

    Readers never see partial output, and a failure leaves the previous output intact.
    """
    staging = OwnedFolder(target.parent, f"_draft-{target.name}")
    try:
        yield staging
    except Exception:
        staging.discard()
        raise
    promote_folder(staging, target)


def publish(df: DataFrame, target: Location) -> DataFrame:
    """Write ``df`` as a Parquet table, replacing any existing one, and read it back."""
    with replacing(target) as staging:
        df.write.parquet(staging.path)
    return target.spark.read.schema(df.schema).parquet(target.path)
