"""Vectorized operations on Arrow text batches within a Spark task."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

#: Approximate number of text bytes processed at a time, to bound per-task memory.
SLICE_BYTES = 2 << 20

# Spark builds batches in an off-heap buffer that grows by doubling. Stay below a resize threshold.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH = "7m"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to a few slices, for tasks with high heap usage."""
    previous_size = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, _SMALL_BATCH)
    try:
        yield
    finally:
        if previous_size != _SMALL_BATCH:
            spark.conf.set(_BATCH_SETTING, previous_size)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build a list array by splitting the values at the offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def build_distinct_list_array(
    parent_indices: np.ndarray, values: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Build a sorted list of distinct values per parent index. Values must be in [0, 2^31)."""
    pairs = np.sort(parent_indices.astype(np.int64) << 32 | values)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return build_list_array(
        np.searchsorted(pairs, np.arange(num_lists + 1) << 32), pairs.astype(np.int32)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is stable across processes."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of the texts, which must be non-null."""
    binary = texts.cast(pa.large_binary())
    offsets = np.frombuffer(
        binary.buffers()[1], np.int64, len(binary) + 1, 8 * binary.offset
    )
    data = np.frombuffer(binary.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_utf8_buffers(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array by splitting UTF-8 bytes at the offsets."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def iter_text_slices(
    batches: Iterable[pa.Array], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield ordered slices of at most ``slice_bytes`` plus one text, treating null as empty."""
    for batch in batches:
        texts = batch.cast(pa.string()).fill_null("")
        byte_offsets = to_utf8_buffers(texts)[1][:-1]
        slice_starts = np.flatnonzero(np.diff(byte_offsets // slice_bytes, prepend=-1))
        for start, end in zip(slice_starts, [*slice_starts[1:], len(texts)]):
            yield texts[start:end]


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts. Word ``i`` is ``vocabulary[ids[i]]``.

    Text ``t`` contains the words from ``offsets[t]`` to ``offsets[t + 1]`` (exclusive).
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray
    _data: np.ndarray
    _text_starts: np.ndarray
    _edges: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: str, lower: bool) -> "Words":
        """Tokenize on ASCII ``separators``, which must include space. ``lower`` lowercases A-Z."""
        data, text_starts = to_utf8_buffers(pc.binary_join_element_wise(texts, "", " "))
        table = bytes.maketrans(separators.encode(), b" " * len(separators))
        normalized = data.tobytes().translate(table.lower() if lower else table)
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(normalized, np.uint8) != 32, prepend=False)
        )
        starts, ends = boundaries[::2], boundaries[1::2]
        words = from_utf8_buffers(
            normalized.translate(None, b" "), lengths_to_offsets(ends - starts)
        )
        encoded = words.dictionary_encode()
        offsets = np.searchsorted(starts, text_starts)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            offsets,
            data,
            text_starts,
            boundaries,
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.offsets, word_indices, side="right") - 1

    def code_points(
        self, first_word: np.ndarray, last_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert inclusive word spans to start and end code point offsets within their texts."""
        continuation_offsets = np.flatnonzero(is_continuation(self._data))

        def to_char_offset(byte_offset: np.ndarray) -> np.ndarray:
            return byte_offset - np.searchsorted(continuation_offsets, byte_offset)

        text_start = to_char_offset(self._text_starts[self.text_of(first_word)])
        start = self._edges[2 * first_word]
        end = self._edges[2 * last_word + 1]
        return to_char_offset(start) - text_start, to_char_offset(end) - text_start
