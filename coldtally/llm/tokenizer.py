"""Broadcast a tokenizer and split texts into chunks that it can encode independently.

Chunks are roughly words, so they repeat often. Per-chunk results are therefore computed once and
then served from a size-limited LRU cache on each worker.
"""

import json
import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from coldtally.llm.batches import (
    build_list_array,
    from_utf8_buffers,
    iter_text_slices,
    to_utf8_buffers,
)
from coldtally.llm.columns import SPACES

#: Maximum size of a tokenizer file, since it is broadcast. Typical files are a few megabytes.
MAX_FILE_BYTES = 256 << 20

#: Maximum size in bytes of each worker's LRU cache of chunks and their results.
MEMORY_BYTES = 32 << 20

# Matches chunks that form a single pre-token regardless of the Unicode version.
_SINGLE_PRETOKEN_PATTERN = r"\A ?[^\P{L}\x{500}-\x{10FFFF}]+\z"

# Byte-level BPE maps a visible Latin-1 byte to itself, and the n-th remaining byte to 256 + n.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[_NON_PRINTABLE_BYTES] = 256 + np.arange(len(_NON_PRINTABLE_BYTES))

# The ideographic space (U+3000) is the highest whitespace code point.
_WHITE_SPACE = [chr(code).encode() for code in range(0x3001) if chr(code).isspace()]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path to ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


def broadcast_tokenizer(spark: SparkSession, path: str | os.PathLike) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file with truncation and padding disabled."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to be a tokenizer")
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if config["model"].get("dropout"):
        raise ValueError(f"{path} uses dropout, so a text has no one encoding")
    full_text_config = {**config, "truncation": None, "padding": None}
    return spark.sparkContext.broadcast(json.dumps(full_text_config))


def get_special_tokens(tokenizer: Tokenizer) -> list[str]:
    """Return the added tokens, which encode as one token anywhere in a text, longest first."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return sorted((token.content for token in added_tokens), key=len, reverse=True)


def is_plain_byte_bpe(tokenizer: Tokenizer) -> bool:
    """Check for byte-level BPE with the standard pre-tokenizer and no text-altering options."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and isinstance(model, models.BPE)
        and pre_tokenizer.use_regex
        and not (
            pre_tokenizer.add_prefix_space
            or tokenizer.normalizer
            or model.ignore_merges
        )
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )


class ChunkMapper:
    """Splits texts into chunks and maps each to integers with ``of_text``, caching the results.

    The standard pre-tokenizer always splits between non-whitespace and following whitespace, and
    between an ASCII letter and punctuation. Texts are split only at those boundaries, and never
    within a byte pair that occurs in a special token. For other tokenizers each text is one chunk.

    A plain word needs no pre-tokenization, so its byte-level representation goes to ``of_piece``.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        of_text: Callable[[str], Iterable[int]],
        of_piece: Callable[[str], Iterable[int]],
    ):
        self._of_text, self._of_piece = of_text, of_piece
        self._known = pa.array([], pa.string())
        self._results = pa.array([], pa.list_(pa.int32()))
        self._is_plain = is_plain_byte_bpe(tokenizer)
        self._may_cut = np.zeros((256, 256), bool)
        self._may_end_space = np.zeros((256, 256), bool)
        if self._is_plain:
            self._may_cut[:, list(SPACES.encode())] = True
            self._may_cut[
                np.ix_(list(ascii_letters.encode()), list(punctuation.encode()))
            ] = True
        for special_token in get_special_tokens(tokenizer):
            for byte_pair in pairwise(special_token.encode()):
                self._may_cut[byte_pair] = False
        for *leading_bytes, last_byte in _WHITE_SPACE:
            self._may_end_space[
                leading_bytes[-1] if leading_bytes else slice(None), last_byte
            ] = True

    def __call__(
        self, batch: pa.Array
    ) -> Iterator[tuple[pa.Array, pa.ListArray, np.ndarray]]:
        """For each slice, yield the texts, per-chunk results and each text's first chunk index."""
        slices, chunks, text_offsets = zip(*map(self._cut, iter_text_slices([batch])))
        ends = np.cumsum(list(map(len, chunks)))
        chunks = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
        results = self._recall(chunks.dictionary)
        for texts, offsets, start, end in zip(slices, text_offsets, [0, *ends], ends):
            yield texts, results.take(chunks.indices[start:end]), offsets

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
        data, text_starts = to_utf8_buffers(texts)
        splits = (
            np.flatnonzero(
                self._may_cut.take(data[:-1].astype(np.uint16) << 8 | data[1:])
            )
            + 1
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[
            splits[~self._may_end_space[data[splits - 2], data[splits - 1]]]
        ] = True
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        return (
            texts,
            from_utf8_buffers(data, boundaries),
            np.searchsorted(boundaries, text_starts),
        )

    def _recall(self, chunks: pa.Array) -> pa.ListArray:
        """Return the results for distinct chunks, computing only the cache misses."""
        batch_indices = pc.index_in(self._known, chunks).fill_null(-1).to_numpy()
        is_hit = batch_indices >= 0
        result_indices = np.full(len(chunks), -1)
        result_indices[batch_indices[is_hit]] = np.flatnonzero(is_hit)
        misses = np.flatnonzero(result_indices < 0)
        result_indices[misses] = len(self._known) + np.arange(len(misses))
        results = pa.concat_arrays(
            [self._results, self._compute(chunks.take(misses))]
        ).take(result_indices)

        # Move this batch's chunks to the front so the least recently used are evicted first.
        cache_keys = pa.concat_arrays([chunks, self._known.filter(~is_hit)])
        cache_values = pa.concat_arrays([results, self._results.filter(~is_hit)])
        sizes = (
            np.asarray(pc.binary_length(cache_keys))
            + 4 * np.asarray(cache_values.value_lengths())
            + 8
        )
        max_entries = np.searchsorted(np.cumsum(sizes), MEMORY_BYTES)
        self._known, self._results = (
            cache_keys[:max_entries],
            cache_values[:max_entries],
        )
        return results

    def _compute(self, chunks: pa.Array) -> pa.ListArray:
        data, boundaries = to_utf8_buffers(chunks)
        byte_level_text = (
            str(_BYTE_TO_UNICODE[data], "utf-16-le") if self._is_plain else ""
        )
        pretoken_mask = (
            np.asarray(pc.match_substring_regex(chunks, _SINGLE_PRETOKEN_PATTERN))
            & self._is_plain
        )
        values, offsets = array("i"), array("i", [0])
        for (start, end), is_pretoken in zip(
            pairwise(memoryview(boundaries)), memoryview(pretoken_mask)
        ):
            if is_pretoken:
                values.extend(self._of_piece(byte_level_text[start:end]))
            else:
                values.extend(self._of_text(str(data[start:end], "utf-8")))
            offsets.append(len(values))
        return build_list_array(np.asarray(offsets), np.asarray(values))


@lru_cache(maxsize=1)
def worker_mapper(
    build: Callable[[Tokenizer], ChunkMapper], shipped: str
) -> ChunkMapper:
    """Return the mapper for a broadcast tokenizer, cached across tasks in a Python worker."""
    return build(Tokenizer.from_str(shipped))
