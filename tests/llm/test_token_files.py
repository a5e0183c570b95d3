"""Test that PFOR block encoding and token files round-trip losslessly."""

import random
import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coldtally.llm import pfor, queries
from coldtally.llm.token_files import read_tokens, write_tokens
from coldtally.llm.tokenizer import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support.results import sorted_rows


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(0, 700),
    st.integers(0, 32),
    st.integers(1, 100),
    st.integers(0, 99),
    st.data(),
)
def test_pfor_round_trips_any_slice(count, bits, percentile, seed, data):
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 2**bits, count) >> rng.integers(0, bits + 1, count)
    blocks, index = pfor.encode(values, percentile)
    start, end = sorted(data.draw(st.integers(0, count)) for _ in range(2))
    assert pfor.decode(blocks, index, 0, count).tolist() == values.tolist()
    assert pfor.decode(blocks, index, start, end).tolist() == values[start:end].tolist()


def test_block_layout_with_one_outlier():
    values = np.array([1000, 1001] * 64)
    values[6] = 1000 + 2**20
    blocks, index = pfor.encode(values)
    exception = (2**19 * 128 + 6).to_bytes(4, "little")
    assert blocks == struct.pack("<IBBB", 1000, 1, 1, 4) + b"\xaa" * 16 + exception
    assert index.tolist() == [0, 27]


def test_blocks_decode_independently():
    values = np.arange(1000) ** 2
    blocks, index = pfor.encode(values)
    corrupted = b"\xff" * index[3] + blocks[index[3] : index[4]]
    assert pfor.decode(corrupted, index, 390, 500).tolist() == values[390:500].tolist()


def test_documents_round_trip_in_id_order_across_shards(
    scattered, tokenizer_path, encode, folder
):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "a <|endoftext|>b", random_text(rng, 500_000)]
    texts += [random_text(rng, 40) for _ in range(90)]
    rows = [*zip(rng.sample(range(-50, 500), len(texts)), texts), (None, "no id")]
    rows += [(777, "twice"), (777, "twice"), (777, "the same id")]
    docs = with_clashing_columns(documents(scattered, rows))
    write_tokens(docs, tokenizer_path, folder, end_id=7)

    stored = read_tokens(scattered, folder).orderBy("start").collect()
    assert len(scattered.read.parquet((folder / "shards").path).collect()) > 1
    assert [row.doc_id for row in stored] == [
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]
    assert [row.start for row in stored] == [
        0,
        *accumulate(len(row.ids) for row in stored),
    ][:-1]
    expected = [(str(doc_id), [*encode(text), 7]) for doc_id, text in rows]
    assert sorted((str(row.doc_id), row.ids) for row in stored) == sorted(expected)
    for doc_id in (777, rows[20][0], 10_000):
        doc_rows = read_tokens(scattered, folder, doc_id).orderBy("start").collect()
        assert doc_rows == [row for row in stored if row.doc_id == doc_id]


def test_normalizing_tokenizer_receives_unchunked_text(spark, folder):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    text = "It's  A Test,\n with <|endoftext|> Café"
    write_tokens(documents(spark, [(1, text)]), path, folder)
    expected = Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    assert read_tokens(spark, folder).first().ids == [*expected, 0]


def test_rejects_out_of_range_percentile(spark, tokenizer_path, folder):
    with pytest.raises(ValueError, match="percentile"):
        write_tokens(documents(spark, []), tokenizer_path, folder, percentile=0)


def test_report_matches_reference_tokenizer(spark, sample, encode):
    expected, start = set(), 0
    for doc_id, text in sorted(read_stored_rows(sample, "documents", "doc_id", "text")):
        ids = [*encode(text), 0]
        expected.add(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert set(sorted_rows(queries.token_export(spark, sample))) == expected
