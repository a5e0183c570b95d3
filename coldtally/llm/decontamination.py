"""Benchmark decontamination: find and remove corpus passages that also occur in a benchmark.

Each task indexes its documents one shard at a time and searches the index for the benchmark's word
n-grams (windows). The corpus is never shuffled, so duplicates and common passages cause no skew.
"""

from collections.abc import Iterator
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtally.functions.text import or_empty
from coldtally.llm.batches import (
    SLICE_BYTES,
    Words,
    build_distinct_list_array,
    build_list_array,
    offsets_to_parent_indices,
    concat_ranges,
    iter_text_slices,
)
from coldtally.llm.columns import replace_spans, unique_column_name, with_struct_fields
from coldtally.llm.fm_index import FMIndex
from coldtally.operators.windows import SplitWindow
from coldtally.storage.scratch import pin, unpin

#: Words are runs of ASCII letters, digits and non-ASCII characters.
SEPARATORS = "".join(
    chr(code) for code in range(128) if chr(code) not in ascii_letters + digits
)

#: Size of each broadcast block of the benchmark. A block may exceed this by at most one item.
BLOCK_BYTES = 8 << 20

_SPAN_FIELDS = ["first_word", "end_word", "start", "end"]
_SPANS_SCHEMA = f"array<struct<{', '.join(f'{name}: int' for name in _SPAN_FIELDS)}>>"
_MATCHES_SCHEMA = (
    f"struct<n_words: bigint, spans: {_SPANS_SCHEMA}, item_ids: array<string>>"
)

# Index symbols: 0 terminates the shard, 1 terminates a document, and word ids start at 2.
_END_OF_TEXT, _FIRST_WORD = 1, 2


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, **size_limits
) -> DataFrame:
    """Annotate each document with the overlap between its ``text`` and the benchmark.

    The benchmark has (``item_id``, ``text``) rows. A window is ``window`` consecutive words of an
    item, or the whole item if it is shorter. Matching ignores ASCII case. The added columns are:

    - ``n_words`` and ``n_hit``: the total word count and the number of words in matched windows;
    - ``spans``: the matches, merged where overlapping or adjacent, each with a half-open word range
      (``first_word``, ``end_word``) and code point range (``start``, ``end``);
    - ``item_ids``: the distinct ids of the matched items, sorted as strings.

    Null and empty texts have no words in either input, and an empty benchmark matches nothing.
    Items with a null id still match but are not listed. Documents are indexed ``shard_bytes`` at a
    time. A benchmark larger than ``block_bytes`` requires one pass over the corpus per block.
    """
    matched_df, matches_col = _search_benchmark(docs, benchmark, window, **size_limits)
    matches = F.col(matches_col)
    n_hit = F.aggregate(
        matches.spans, F.lit(0), lambda acc, s: acc + s.end_word - s.first_word
    )
    fields = F.struct(
        matches.n_words, n_hit.cast("bigint"), matches.spans, matches.item_ids
    )
    return with_struct_fields(
        matched_df, fields, ["n_words", "n_hit", "spans", "item_ids"]
    ).drop(matches_col)


def remove_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, **size_limits
) -> DataFrame:
    """Replace each span reported by ``find_overlaps`` with a newline.

    Documents whose words are all matched are dropped. Documents with no matches, including those
    with null text, are returned unchanged.
    """
    matched_df, matches_col = _search_benchmark(docs, benchmark, window, **size_limits)
    text = F.col("text")
    spans = F.col(matches_col).spans
    n_words = F.col(matches_col).n_words
    cleaned_text = F.when(
        F.size(spans) > 0, replace_spans(text, spans, "\n")
    ).otherwise(text)
    is_fully_matched = F.exists(
        spans, lambda span: span.end_word - span.first_word == n_words
    )
    return (
        matched_df.filter(~is_fully_matched)
        .withColumn("text", cleaned_text)
        .drop(matches_col)
    )


def _search_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    shard_bytes: int = SLICE_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, str]:
    """Return the documents with a struct column of benchmark matches, and that column's name."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    matches_col = unique_column_name(docs, "_found")
    pinned_dfs = []
    docs = docs.withColumn(
        matches_col, F.struct(F.lit(0), F.array(), F.array()).cast(_MATCHES_SCHEMA)
    )
    for block_index, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        if block_index:
            docs = pin(docs)
            unpin(*pinned_dfs)
            pinned_dfs = [docs]
        windows = docs.sparkSession.sparkContext.broadcast(
            _build_window_index(items, window)
        )
        docs = with_struct_fields(
            docs,
            F.struct(_accumulate_matches(F.col(matches_col), windows, shard_bytes)),
            [matches_col],
        )
    return docs, matches_col


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the benchmark in blocks of bounded size. An empty benchmark yields one empty block."""
    item_id = F.col("item_id").cast("string")
    text = or_empty("text")
    size = F.octet_length(F.concat_ws(" ", item_id, text)) + 1
    items = benchmark.select(item_id, text.alias("text"), size.alias("size"))
    items_with_offsets = pin(SplitWindow(items, [], ["text"]).running_sums(end="size"))
    block = F.expr(f"(end - size) div {block_bytes}")
    for block_id in [
        row[0] for row in items_with_offsets.select(block).distinct().collect()
    ] or [0]:
        yield items_with_offsets.filter(block == block_id).select(
            "item_id", "text"
        ).toArrow()
    unpin(items_with_offsets)


def _build_window_index(items: pa.Table, window: int) -> dict:
    """Build the vocabulary, the item ids and a window-to-items inverted index per window length."""
    words = Words.of(
        items["text"].combine_chunks().cast(pa.string()), SEPARATORS, lower=True
    )
    word_counts = np.diff(words.offsets)
    by_length = []
    for length in np.unique(np.minimum(word_counts[word_counts > 0], window)):
        item_indices = np.flatnonzero(np.minimum(word_counts, window) == length)
        ngram_counts = word_counts[item_indices] - length + 1
        all_ngrams = words.ids[
            concat_ranges(words.offsets[item_indices], ngram_counts)[:, None]
            + np.arange(length)
        ]
        ngrams, ngram_ids = np.unique(all_ngrams, axis=0, return_inverse=True)
        postings = build_distinct_list_array(
            ngram_ids.ravel(), item_indices.repeat(ngram_counts), len(ngrams)
        )
        by_length.append((ngrams, postings))
    item_ids = items["item_id"].combine_chunks()
    return {
        "vocabulary": words.vocabulary,
        "item_ids": item_ids,
        "by_length": by_length,
    }


def _accumulate_matches(
    previous_matches: Column, windows: Broadcast, shard_bytes: int
) -> Column:
    """Merge ``previous_matches`` with the matches for the next broadcast block of windows."""

    @F.arrow_udf(_MATCHES_SCHEMA)
    def search_shards(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch, matches in batches:
            for texts in iter_text_slices([batch], shard_bytes):
                yield _search_shard(texts, matches[: len(texts)], **windows.value)
                matches = matches[len(texts) :]

    return search_shards("text", previous_matches)


def _search_shard(
    texts: pa.Array,
    previous_matches: pa.Array,
    vocabulary: pa.Array,
    item_ids: pa.Array,
    by_length: list,
) -> pa.StructArray:
    words = Words.of(texts, SEPARATORS, lower=True)
    index = FMIndex(np.insert(words.ids + _FIRST_WORD, words.offsets[1:], _END_OF_TEXT))
    text_ends = words.offsets[1:] + np.arange(len(texts))
    local_ids = (
        pc.index_in(vocabulary, value_set=words.vocabulary).fill_null(-1).to_numpy()
    )

    spans = previous_matches.field("spans")
    text_offsets = words.offsets[offsets_to_parent_indices(spans.offsets.to_numpy())]
    starts, ends = (
        [text_offsets + spans.flatten().field(name).to_numpy()]
        for name in _SPAN_FIELDS[:2]
    )
    matched_ids = [set(ids) for ids in previous_matches.field("item_ids").to_pylist()]
    for ngrams, postings in by_length:
        candidates = np.flatnonzero((local_ids[ngrams] >= 0).all(axis=1))
        candidate_indices, positions = index.find(
            local_ids[ngrams[candidates]] + _FIRST_WORD
        )
        text_indices = np.searchsorted(text_ends, positions)
        starts.append(positions - text_indices)
        ends.append(positions - text_indices + ngrams.shape[1])
        ngrams_by_text = build_distinct_list_array(
            text_indices, candidates[candidate_indices], len(texts)
        )
        for text_index in np.unique(text_indices):
            item_indices = (
                postings.take(ngrams_by_text[text_index].values).flatten().unique()
            )
            matched_ids[text_index].update(
                item_ids.take(item_indices).drop_null().to_pylist()
            )

    merged_spans = _merge_spans(words, np.concatenate(starts), np.concatenate(ends))
    sorted_ids = pa.array(map(sorted, matched_ids), pa.list_(pa.string()))
    columns = [np.diff(words.offsets), merged_spans, sorted_ids]
    return pa.StructArray.from_arrays(columns, ["n_words", "spans", "item_ids"])


def _merge_spans(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """Merge the shard's overlapping or adjacent word ranges into a list of spans per text."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_span_start = (starts > np.roll(max_ends, 1)) | (
        np.diff(words.text_of(starts), prepend=-1) != 0
    )
    starts = starts[is_span_start]
    ends = max_ends[np.roll(is_span_start, -1)]
    text_offsets = words.offsets[words.text_of(starts)]
    fields = [
        starts - text_offsets,
        ends - text_offsets,
        *words.code_points(starts, ends - 1),
    ]
    spans = pa.StructArray.from_arrays(
        [field.astype(np.int32) for field in fields], _SPAN_FIELDS
    )
    return build_list_array(np.searchsorted(starts, words.offsets), spans)
