"""Test exact deduplication against a dict-based reference implementation."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coldtally.llm import queries
from coldtally.llm.definitions import get_reference_sql
from coldtally.llm.exact_dedup import (
    drop_exact_duplicates,
    find_heavy_hitters,
    mark_duplicates,
    misra_gries,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_clashing_columns,
    run_sql,
    with_clashing_columns,
)
from tests.support.results import assert_results_equal, sort_rows, sorted_rows


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    frequent_texts = [
        rng.choice(["the same", "the  same", "\tthe same\n", "th esame"])
        for _ in range(150)
    ]
    texts = [
        *frequent_texts,
        *(f"text {rng.randrange(120)}" for _ in range(200)),
        *EDGE_CASE_TEXTS,
    ]
    texts += ["The same", "the\xa0same", "long " * 100_000, "long" * 100_000]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (None, "\tthe same\n"), (None, "without an id")]
    return [*rows, *rows[:60], *[(900, "  the same  ")] * 5]


def expected_marks(rows):
    groups = {}
    for doc_id, text in sorted(
        rows, key=lambda r: (-len(r[1] or ""), r[0] is None, r[0] or 0)
    ):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append(
            (doc_id, text)
        )
    return [
        (
            doc_id,
            group[0][0],
            len(group),
            rank == 0,
            sha256(key.encode()).hexdigest(),
            text,
        )
        for key, group in groups.items()
        for rank, (doc_id, text) in enumerate(group)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 12), max_size=30), max_size=8), st.integers(1, 6)
)
def test_misra_gries_respects_size_and_error_bounds(batches, counters):
    exact_counts = Counter(sum(batches, []))
    summary = misra_gries(batches, counters)
    assert len(summary) <= counters
    assert all(
        0 <= n - summary[v] <= exact_counts.total() / (counters + 1)
        for v, n in exact_counts.items()
    )


def test_heavy_hitters_exclude_false_positives(scattered):
    digest_rows = [("common", n) for n in range(5, 45)] + [
        (f"rare {n // 2}", n) for n in range(60)
    ]
    digests_df = documents(scattered, digest_rows, "text_sha256 string, merit bigint")
    assert sorted_rows(find_heavy_hitters(digests_df, counters=9)) == [
        ("common", 5, 40)
    ]


@pytest.mark.parametrize("counters", [1, 5, 20_000])
def test_heavy_hitter_split_does_not_affect_results(scattered, rows, counters):
    docs_df = with_clashing_columns(documents(scattered, rows))
    expected = expected_marks(rows)
    assert sorted_rows(mark_duplicates(docs_df, counters)) == sort_rows(
        mark[:-1] for mark in expected
    )
    deduped_df = drop_exact_duplicates(docs_df, counters)
    assert sorted_rows(deduped_df, "doc_id", "text") == sort_rows(
        (m[0], m[5]) for m in expected if m[3]
    )
    assert keeps_clashing_columns(deduped_df)


def test_report_matches_reference_sql(spark, sample):
    expected = run_sql(sample, get_reference_sql(queries.exact_dedup))
    assert_results_equal(queries.exact_dedup(spark, sample), expected)
