"""Test the FM-index and benchmark overlap detection against brute-force scans."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coldtally.llm import queries
from coldtally.llm.decontamination import find_overlaps, remove_overlaps
from coldtally.llm.definitions import load_sql
from coldtally.llm.fm_index import FMIndex, suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_clashing_columns,
    lower_ascii,
    random_text,
    run_sql,
    with_clashing_columns,
)
from tests.support.results import assert_results_equal, physical_plan, sorted_rows

ITEMS_SCHEMA = "item_id bigint, text string"
WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SYMBOLS = st.lists(st.integers(1, 3), min_size=3, max_size=150)


@settings(deadline=None, database=None)
@given(SYMBOLS)
def test_suffixes_are_sorted(symbols):
    text = [*symbols, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@settings(deadline=None, database=None)
@given(SYMBOLS, st.integers(1, 4), st.integers(1, 20), st.randoms())
def test_fm_index_finds_all_occurrences(symbols, length, sample_rate, rng):
    patterns = [rng.choices(symbols, k=length) for _ in range(6)]
    matches = FMIndex(np.array(symbols), sample_rate).find(np.array(patterns))
    assert sorted(zip(*matches)) == [
        (pattern_idx, start)
        for pattern_idx, pattern in enumerate(patterns)
        for start in range(len(symbols))
        if symbols[start : start + length] == pattern
    ]


def brute_force_scan(text, items, window):
    """Scan every position and return the word count, matched word count, spans and item IDs."""
    matches = list(WORD_PATTERN.finditer(lower_ascii(text)))
    ngram_index = {}
    for item_id, item_text in items:
        item_words = WORD_PATTERN.findall(lower_ascii(item_text))
        for start in range(max(len(item_words) - window + 1, bool(item_words))):
            ngram_index.setdefault(
                tuple(item_words[start : start + window]), set()
            ).add(item_id)
    words, hit_positions, matched_ids = [match[0] for match in matches], set(), set()
    for length in {len(ngram) for ngram in ngram_index}:
        for start in range(len(words) - length + 1):
            if item_ids := ngram_index.get(tuple(words[start : start + length])):
                hit_positions.update(range(start, start + length))
                matched_ids |= item_ids
    starts, ends = (
        sorted(n for n in hit_positions if n + step not in hit_positions)
        for step in (-1, 1)
    )
    spans = [
        (a, b + 1, matches[a].start(), matches[b].end()) for a, b in zip(starts, ends)
    ]
    return (
        len(words),
        len(hit_positions),
        spans,
        sorted(str(i) for i in matched_ids if i is not None),
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 130}])
def test_overlaps_match_brute_force_scan(scattered, sizes):
    rng = random.Random(2)

    def make_text(n_words):
        words = rng.choices(["a", "B", "b", "é", "É", "😀", "7"], k=n_words)
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    items = [*enumerate(make_text(rng.randrange(3, 9)) for _ in range(12))]
    items += [
        (20, None),
        (21, "?!"),
        (3, "7 7"),
        (None, "😀 😀 a"),
        items[0],
        (22, "unseen word"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        make_text(20_000),
        *(make_text(rng.randrange(40)) for _ in range(80)),
    ]
    rows = list(enumerate(texts))
    rows += [rows[-1], (None, items[1][1])]
    docs_df = documents(scattered, rows)
    benchmark_df = documents(scattered, items, ITEMS_SCHEMA)
    actual = find_overlaps(
        docs_df, with_clashing_columns(benchmark_df), window=4, **sizes
    ).collect()
    assert len(actual) == len(rows) and sum(row.n_hit > 0 for row in actual) > 20
    for row in actual:
        spans = [tuple(span) for span in row.spans]
        assert (row.n_words, row.n_hit, spans, row.item_ids) == brute_force_scan(
            row.text, items, 4
        )


def test_removes_overlaps_and_preserves_clean_documents(spark):
    passage = random_text(random.Random(3), 14)
    halves = passage.split()[:7], passage.split()[7:]
    clean_rows = [*enumerate([*EDGE_CASE_TEXTS, *map(" ".join, halves)], 10)]
    rows = [
        (1, f"Café: {passage.upper()}! Then 😀 {passage}."),
        (2, f"({passage})"),
        *clean_rows,
    ]
    docs_df = with_clashing_columns(
        documents(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    )
    cleaned_df = remove_overlaps(
        docs_df, documents(spark, [(1, passage)], ITEMS_SCHEMA)
    )
    assert dict(sorted_rows(cleaned_df, "doc_id", "text")) == dict(
        [(1, "Café: \n! Then 😀 \n."), *clean_rows]
    )
    assert cleaned_df.columns == docs_df.columns and keeps_clashing_columns(cleaned_df)


def test_empty_benchmark_has_no_overlaps(spark):
    docs_df = with_clashing_columns(documents(spark, [(1, "some words")]))
    overlaps_df = find_overlaps(docs_df, documents(spark, [], ITEMS_SCHEMA))
    assert sorted_rows(overlaps_df, "n_words", "n_hit", "item_ids") == [(2, 0, [])]
    assert keeps_clashing_columns(overlaps_df, "n_words")


def test_report_matches_reference_sql_without_shuffle(spark, sample):
    report_df = queries.decontamination(spark, sample)
    reference_sql = load_sql("benchmark_hits")
    assert_results_equal(
        report_df.drop("removal_spans"), run_sql(sample, reference_sql)
    )
    assert report_df.filter("contaminated").count() > 0
    assert "Exchange" not in physical_plan(report_df)
