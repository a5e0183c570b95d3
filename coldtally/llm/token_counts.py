"""Exact token counts for every prefix of every text, computed by dynamic programming.

A token sequence is the BPE encoding of its bytes if and only if each adjacent pair is the encoding
of its own bytes. So exactly one of the tokens ending at a position is compatible with the last
token of the preceding prefix, and the count at that position is that prefix's count plus one. The
counts form an array column that can be persisted, so token budget queries can then run in the JVM.
"""

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coldtally.functions.text import WHITE_SPACE, or_empty
from coldtally.llm.batches import (
    is_continuation,
    build_list_array,
    lengths_to_offsets,
    to_utf8_buffers,
)
from coldtally.llm.columns import with_struct_fields
from coldtally.llm.tokenizer import (
    ChunkMapper,
    is_plain_byte_bpe,
    broadcast_tokenizer,
    get_special_tokens,
    worker_mapper,
)

# Contractions that the pre-tokenizer splits in two when their last letter is truncated.
_LONG_CONTRACTIONS = {"'re", "'ve", "'ll"}
_PAIR_CACHE_SIZE = 1 << 18


def with_prefix_tokens(docs: DataFrame, tokenizer: str | os.PathLike) -> DataFrame:
    """Add ``prefix_tokens``, whose element i is the token count of the first i + 1 code points.

    Each count matches encoding that prefix on its own with the ``tokenizers`` library, without
    adding special tokens. The tokenizer file must define a byte-level BPE. A null or empty ``text``
    produces an empty array. Rows are processed independently, so there is no shuffle.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer)
    if not is_plain_byte_bpe(Tokenizer.from_str(tokenizer_bc.value)):
        raise ValueError(
            f"prefix counts need a plain byte-level BPE, which {tokenizer} is not"
        )

    @F.arrow_udf("array<int>")
    def prefix_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_chunks = worker_mapper(chunk_counter, tokenizer_bc.value)
        for batch in batches:
            yield from (
                build_prefix_counts(*slice_result)
                for slice_result in count_chunks(batch)
            )

    return with_struct_fields(docs, F.struct(prefix_tokens("text")), ["prefix_tokens"])


def tokens_in_prefix(length: Column | int) -> Column:
    """Return the token count of the first ``length`` code points, or the full text if shorter."""
    last_index = F.least(F.lit(length), F.size("prefix_tokens")).cast("int") - 1
    return F.zeroifnull(F.get("prefix_tokens", last_index)).cast("bigint")


def token_count() -> Column:
    """Return the token count of the full text."""
    return tokens_in_prefix(F.size("prefix_tokens"))


def longest_prefix_within(budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix with at most ``budget`` tokens.

    Token counts are not monotonic in prefix length, so this finds the last prefix within budget
    instead of stopping at the first one that exceeds it.
    """
    valid_lengths = F.transform(
        "prefix_tokens", lambda count, i: F.when(count <= budget, i + 1)
    )
    full_length = F.when(token_count() <= budget, F.size("prefix_tokens"))
    return F.coalesce(full_length, F.array_max(valid_lengths), F.lit(0)).cast("bigint")


def truncate_to_tokens(budget: Column | int) -> Column:
    """Return the longest prefix of ``text`` that has at most ``budget`` tokens."""
    return F.left(or_empty("text"), longest_prefix_within(budget).cast("int"))


def chunk_counter(tokenizer: Tokenizer) -> ChunkMapper:
    """Build a mapper that computes the prefix token count at every byte of each chunk."""
    counter = PrefixTokenCounter(tokenizer)
    return ChunkMapper(tokenizer, counter.text_counts, counter.piece_counts)


def build_prefix_counts(
    texts: pa.Array, chunks: pa.ListArray, text_offsets: np.ndarray
) -> pa.ListArray:
    """Combine per-byte chunk counts into per-code-point prefix counts for each text.

    A prefix's count is the sum over its complete chunks plus the count for its partial last chunk.
    """
    chunk_counts = chunks.values.to_numpy()
    chunk_offsets = chunks.offsets.to_numpy()
    token_offsets = lengths_to_offsets(chunk_counts[chunk_offsets[1:] - 1]).astype(
        np.int32
    )
    base_counts = token_offsets[:-1] - np.repeat(
        token_offsets[text_offsets[:-1]], np.diff(text_offsets)
    )
    per_byte_counts = chunk_counts + np.repeat(base_counts, np.diff(chunk_offsets))

    data, text_starts = to_utf8_buffers(texts)
    non_final_bytes = np.flatnonzero(is_continuation(data)) - 1
    offsets = text_starts - np.searchsorted(non_final_bytes, text_starts)
    return build_list_array(offsets, np.delete(per_byte_counts, non_final_bytes))


class PrefixTokenCounter:
    """Computes the prefix token count at every byte of a text in linear time."""

    def __init__(self, tokenizer: Tokenizer):
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        self._special = re.compile(
            "|".join(map(re.escape, get_special_tokens(tokenizer))) or "(?!)"
        )
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._survive_merging)
        self._tokens = ahocorasick.Automaton()
        for token in tokenizer.get_vocab(with_added_tokens=False):
            self._tokens.add_word(token, token)
        self._tokens.make_automaton()

    def text_counts(self, text: str) -> list[int]:
        """Return per-byte prefix counts for a text that may contain special tokens."""
        counts, position = [0], 0
        for match in self._special.finditer(text):
            # A special token is encoded as ordinary text until its last character completes it.
            start_byte = len(counts) - 1 + len(text[position : match.start()].encode())
            self._extend(counts, text[position : match.end()])
            counts[-1], position = counts[start_byte] + 1, match.end()
        self._extend(counts, text[position:])
        return counts[1:]

    def _extend(self, counts: list[int], text: str) -> None:
        """Append prefix counts for ordinary text, pre-tokenized as if nothing followed it."""
        total, prev_whitespace, prev_total = counts[-1], "", 0
        for pretoken, (start, end) in self._split(text):
            new_counts = [total + count for count in self.piece_counts(pretoken)]
            next_total = new_counts[-1]
            if pretoken in _LONG_CONTRACTIONS:
                new_counts[1] = total + 2
            if prev_whitespace and text[start] in WHITE_SPACE:
                # The last character of a whitespace run is only split off when more text follows.
                width = len(text[start].encode())
                new_counts[width - 1] = (
                    prev_total
                    + self.piece_counts(prev_whitespace + pretoken[:width])[-1]
                )
            prev_whitespace = pretoken if text[end - 1] in WHITE_SPACE else ""
            prev_total = total
            counts += new_counts
            total = next_total

    def piece_counts(self, pretoken: str) -> list[int]:
        """Return per-byte prefix counts for one pre-token in its byte-level representation."""
        last_tokens, counts = [""], [0]
        for end, token in self._tokens.iter(pretoken):
            start = end + 1 - len(token)
            if len(last_tokens) == end + 1 and self._may_follow(
                last_tokens[start], token
            ):
                last_tokens.append(token)
                counts.append(counts[start] + 1)
        if len(last_tokens) != len(pretoken) + 1:
            raise ValueError(
                "the tokenizer has no token for one of the bytes of a text"
            )
        return counts[1:]

    def _survive_merging(self, left: str, right: str) -> bool:
        merged = [token.value for token in self._merge(left + right)]
        return merged == ([left, right] if left else [right])
