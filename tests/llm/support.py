"""Helpers for building and querying small synthetic test corpora."""

import random
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtally.operators.grouping import create_literal_df

#: Edge cases that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "Ünï 😀 çödé\x00 \xa0end",
    "line\n\nline\r\n",
    "x" * 3000,
]

# Column names that the operators also use, plus some that require quoting.
_CLASHING_COLUMNS = (
    "row size count key line lines digest place node words dropped merit winner views _found "
    "_slice _salt text_hash N_WORDS n_lines kept secrets verdict prefix_tokens a.b we`ird"
).split()


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def random_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random text in which any word 5-gram is very unlikely to repeat."""
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def documents(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    return create_literal_df(spark, list(rows), schema).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in _CLASHING_COLUMNS))


def keeps_clashing_columns(df: DataFrame, *replaced: str) -> bool:
    """Return whether all ``with_clashing_columns`` columns except ``replaced`` are preserved."""
    row = df.first()
    return all(
        row[name] == "mine"
        for name in _CLASHING_COLUMNS
        if name.lower() not in replaced
    )


def read_stored_rows(corpus_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(Path(corpus_dir, f"{table_name}.parquet")).select(columns)
    return list(zip(*table.to_pydict().values()))


def run_sql(corpus_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the corpus tables."""
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "pages"):
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{Path(corpus_dir, f'{name}.parquet')}'"
            )
        return conn.sql(statement).to_arrow_table()
