"""Test the per-worker chunk cache."""

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from coldtally.llm.tokenizer import ChunkMapper


@pytest.mark.parametrize(
    "memory, expected",
    [(1000, "aa bb cc dd"), (40, "aa bb cc dd bb"), (0, "aa bb aa cc aa dd bb")],
    ids=["room for all", "room for two", "no room"],
)
def test_cache_evicts_least_recently_used_chunks(
    monkeypatch, tokenizer_path, memory, expected
):
    monkeypatch.setattr("coldtally.llm.tokenizer.MEMORY_BYTES", memory)
    cache_misses = []

    def encode_chunk(chunk):
        cache_misses.append(chunk)
        return list(chunk.encode())

    mapper = ChunkMapper(
        Tokenizer.from_file(str(tokenizer_path)), encode_chunk, encode_chunk
    )
    for texts in (["aa", "bb", "aa"], ["aa", "cc"], [""], ["aa", "dd"], ["bb"]):
        [(_, chunks, _)] = mapper(pa.array(texts))
        assert chunks.to_pylist() == [list(text.encode()) for text in texts if text]
    assert cache_misses == expected.split()
