"""Line-level deduplication of boilerplate such as menus, footers and licence notices.

Implemented entirely with DataFrame and SQL functions.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtally.functions.text import or_empty
from coldtally.llm.columns import SPACES, text_digest, lower_ascii
from coldtally.llm.line_runs import LineFrequencyCounter
from coldtally.operators.joins import lookup_join, salted_join
from coldtally.operators.skew import find_hot_values
from coldtally.storage.scratch import pin, new_scratch_folder, unpin


def dedup_lines(
    docs: DataFrame,
    min_length: int = 40,
    min_documents: int = 5,
    batches: int = 6,
    fan_in: int = 3,
) -> DataFrame:
    """Remove frequent lines from ``text`` and add the ``n_lines`` and ``n_dropped`` columns.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing ASCII
    letters. A line of at least ``min_length`` code points that occurs in at least ``min_documents``
    documents is kept only in the one with the largest ``doc_id``, which retains every occurrence.

    Rows with the same id count as one document, and a null id sorts lowest. A null or empty text is
    one empty line. The corpus is added to ``LineFrequencyCounter`` in ``batches`` by descending id,
    so a line already known to be frequent is not stored again. Batching does not affect the result.
    """
    spark = docs.sparkSession
    lines = pin(hash_lines(docs, min_length))
    folder = new_scratch_folder(spark, "line-runs")
    counter = LineFrequencyCounter(spark, folder, min_documents, fan_in)
    for batch_index, batch_filter in enumerate(_build_id_range_filters(lines, batches)):
        counter.add(lines.filter(batch_filter), f"batch-{batch_index}")
    frequent_lines = counter.frequent()
    cleaned_df = drop_frequent_lines(docs, lines, frequent_lines)
    folder.discard()
    unpin(lines, frequent_lines)
    return cleaned_df


def hash_lines(docs: DataFrame, min_length: int = 40) -> DataFrame:
    """Hash each ``line`` that meets ``min_length``, keeping its document and ``line_no``."""
    lines = docs.select("doc_id", _text_hash(), _split_lines().alias("lines"))
    exploded_df = lines.select(
        "doc_id", "text_hash", F.posexplode("lines").alias("line_no", "line")
    )
    trimmed_line = F.btrim("line", F.lit(SPACES))
    eligible_lines = exploded_df.filter(F.length(trimmed_line) >= min_length)
    return eligible_lines.withColumn("line", text_digest(lower_ascii(trimmed_line)))


def drop_frequent_lines(
    docs: DataFrame, lines: DataFrame, frequent_lines: DataFrame
) -> DataFrame:
    """Remove each line in ``LineFrequencyCounter.frequent`` from all documents but its ``keeper``.

    ``lines`` is the materialized output of ``hash_lines``. Only hashes and line numbers are joined
    to the frequent lines; the full texts are shuffled once.
    """
    join_keys = ["doc_id", "text_hash"]
    lines_to_drop = pin(
        salted_join(
            lines, frequent_lines, ["line"], "inner", find_hot_values(lines, ["line"])
        )
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(*join_keys)
        .agg(F.collect_set("line_no").alias("dropped"))
    )
    keyed_df = docs.select("doc_id", _text_hash(), F.struct("*").alias("row"))
    joined_df = lookup_join(
        keyed_df,
        lines_to_drop,
        join_keys,
        hot=find_hot_values(keyed_df.drop("row"), join_keys),
    )
    split_df = joined_df.select(
        "row",
        F.coalesce("dropped", F.array()).alias("dropped"),
        F.explode(F.array(_split_lines("row.text"))).alias("lines"),
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    result_columns = {
        "text": F.array_join(
            F.transform(retained_indices, lambda i: F.get("lines", i)), "\n"
        ),
        "n_lines": F.size("lines").cast("bigint"),
        "n_dropped": F.size("dropped").cast("bigint"),
    }
    columns = {name.lower(): F.col("row")[name].alias(name) for name in docs.columns}
    columns |= {name: value.alias(name) for name, value in result_columns.items()}
    return split_df.select(*columns.values())


def _split_lines(text_col: str = "text") -> Column:
    return F.split(or_empty(text_col), "\n")


def _text_hash() -> Column:
    """Hash the text to distinguish rows that share an id."""
    return F.xxhash64(or_empty("text")).alias("text_hash")


def _build_id_range_filters(lines: DataFrame, n_ranges: int) -> list[Column]:
    """Build filters that split the lines into id ranges of similar size, largest ids first."""
    doc_id = F.col("doc_id")
    quantiles = [i / n_ranges for i in range(1, n_ranges)]
    bounds = (
        lines.agg(F.percentile_approx(doc_id, quantiles)).first()[0]
        if quantiles
        else None
    )
    lower_bound_filters = [
        doc_id.isNotNull() & (doc_id >= bound) for bound in sorted(set(bounds or []))
    ]
    filter_pairs = pairwise([F.lit(False), *reversed(lower_bound_filters), F.lit(True)])
    return [current & ~previous for previous, current in filter_pairs]
