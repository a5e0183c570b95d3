"""Convert text to sets of hashed word shingles."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from coldtally.llm.batches import (
    Words,
    hash_strings,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    iter_text_slices,
)
from coldtally.llm.columns import SPACES

# Odd multiplier (2^64 / golden ratio) that makes a shingle's hash depend on word order.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: Column | str, shingle_size: int) -> Column:
    """Return the sorted, distinct 64-bit hashes of every ``shingle_size`` consecutive words.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Text shorter than
    ``shingle_size`` words produces one shingle, and text with no words produces none.
    """

    @F.arrow_udf("array<bigint>")
    def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            yield _build_shingle_sets(Words.of(texts, SPACES, lower=True), shingle_size)

    return compute_shingles(text)


def _build_shingle_sets(words: Words, shingle_size: int) -> pa.ListArray:
    # Zero-pad each text so that short texts fill one shingle and no shingle spans two texts.
    word_counts = np.diff(words.offsets)
    padding = shingle_size - 1
    starts = words.offsets[:-1] + padding * np.arange(len(word_counts))
    padded = np.zeros(len(words.ids) + padding * len(word_counts), np.uint64)
    padded[concat_ranges(starts, word_counts)] = hash_strings(words.vocabulary)[
        words.ids
    ]

    rolling_hashes = np.zeros(len(padded) - padding, np.uint64)
    for shift in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * _HASH_MULTIPLIER + padded[shift:][: len(rolling_hashes)]
        )
    shingle_counts = np.maximum(word_counts - padding, word_counts > 0)
    values = rolling_hashes[concat_ranges(starts, shingle_counts)].view(np.int64)
    offsets = lengths_to_offsets(shingle_counts)

    for start, end in pairwise(offsets):
        values[start:end].sort()
    distinct_mask = values != np.roll(values, 1)
    distinct_mask[offsets[:-1][shingle_counts > 0]] = True
    return build_list_array(
        lengths_to_offsets(distinct_mask)[offsets], values[distinct_mask]
    )
