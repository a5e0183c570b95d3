"""Skew-aware exact deduplication that handles very frequent texts separately.

A Misra-Gries summary finds candidate heavy-hitter digests. An exact count verifies them and selects
the row to keep for each. The result is broadcast, so duplicates of those texts are resolved
map-side. No other digest has enough rows to skew a partition in the regular shuffle.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldtally.functions.text import or_empty
from coldtally.llm.columns import SPACES
from coldtally.storage.scratch import pin, unpin

#: Misra-Gries summary size. With k counters it finds every digest on more than 1 / (k + 1) of rows.
MAX_COUNTERS = 20_000


def mark_duplicates(docs: DataFrame, counters: int = MAX_COUNTERS) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are compared with ASCII whitespace removed, so null, empty and blank texts form one group.
    The row with the most code points is kept, with ties broken by smallest id (nulls last). If rows
    tie on both, exactly one is marked ``kept``.
    """
    keyed_df = _add_dedup_keys(docs).withColumn("tag", F.monotonically_increasing_id())
    keys_df = pin(
        keyed_df.select("text_sha256", F.struct("merit.*", "tag").alias("merit"))
    )
    joined_df = keys_df.join(
        F.broadcast(find_heavy_hitters(keys_df, counters)), "text_sha256", "left"
    )
    digest_window = Window.partitionBy("text_sha256")
    window_columns = {
        "winner": F.min("merit").over(digest_window),
        "group_size": F.count("*").over(digest_window),
    }
    infrequent_df = joined_df.filter(F.isnull("winner")).withColumns(window_columns)
    return (
        joined_df.filter(F.isnotnull("winner"))
        .unionByName(infrequent_df)
        .select(
            "merit.doc_id",
            F.col("winner.doc_id").alias("keep_id"),
            "group_size",
            (F.col("merit.tag") == F.col("winner.tag")).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_duplicates(docs: DataFrame, counters: int = MAX_COUNTERS) -> DataFrame:
    """Return the rows that ``mark_duplicates`` keeps, with all their columns.

    Lower-ranked duplicates of frequent texts are filtered out before the shuffle.
    """
    keyed_df = _add_dedup_keys(docs)
    keys_df = pin(keyed_df.drop("row"))
    joined_df = keyed_df.join(
        F.broadcast(find_heavy_hitters(keys_df, counters)), "text_sha256", "left"
    )
    unpin(keys_df)
    row_number = F.row_number().over(Window.partitionBy("text_sha256").orderBy("merit"))
    candidates = joined_df.filter(
        F.isnull("winner") | (F.col("merit") == F.col("winner"))
    )
    return (
        candidates.withColumn("place", row_number).filter("place = 1").select("row.*")
    )


def misra_gries(batches: Iterable[Iterable], counters: int) -> Counter:
    """Build a Misra-Gries frequency summary of at most ``counters`` values.

    Each count is underestimated by less than 1 / ``counters`` of the total. Decrements are applied
    once per batch, as in mergeable summaries (Agarwal et al., 2012).
    """
    summary = Counter()
    for batch in batches:
        summary.update(batch)
        if len(summary) > counters:
            *top_counts, (_, decrement) = summary.most_common(counters + 1)
            summary = Counter(
                {
                    value: count - decrement
                    for value, count in top_counts
                    if count > decrement
                }
            )
    return summary


def _add_dedup_keys(docs: DataFrame) -> DataFrame:
    """Return each ``row`` with its digest and ``merit`` sort key. The lowest key is the one kept."""
    sort_key = F.struct(
        (-F.length(or_empty("text"))).alias("shortness"),
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
    )
    digest = F.sha2(_remove_whitespace(or_empty("text")), 256).alias("text_sha256")
    return docs.select(F.struct("*").alias("row"), digest, sort_key.alias("merit"))


def _remove_whitespace(text: Column) -> Column:
    for space in SPACES:
        text = F.replace(text, F.lit(space))
    return text


def find_heavy_hitters(df: DataFrame, counters: int) -> DataFrame:
    """Return the exact group size and lowest sort key of at most ``counters`` frequent digests."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = (batch[0].to_numpy(zero_copy_only=False) for batch in batches)
        if summary := misra_gries(digests, counters):
            yield pa.record_batch(
                {"text_sha256": list(summary), "count": list(summary.values())}
            )

    # Merge the per-task summaries, keeping only the digests with the highest total counts.
    candidates = (
        df.select("text_sha256")
        .mapInArrow(summarize, "text_sha256 string, count bigint")
        .groupBy("text_sha256")
        .agg(F.sum("count").alias("count"))
        .orderBy(F.desc("count"), "text_sha256")
        .limit(counters)
    )
    return pin(
        df.join(F.broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.min("merit").alias("winner"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > max(df.count() // (counters + 1), 1))
    )
