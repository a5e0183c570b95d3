"""Test source mixing against reference water-filling and highest-quotient apportionment."""

import random
import re
from collections import Counter

import pytest

from coldtally.llm import queries
from coldtally.llm.mixing import plan_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_clashing_columns,
    random_text,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support.results import sorted_rows

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def expected_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: 1 + rank % 3 for rank, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        rate = (sizes.total() - sum(capped_targets.values())) / sum(weights.values())
        sources_over_cap = [
            source for source in weights if rate * weights[source] > 3 * sizes[source]
        ]
        if not sources_over_cap:
            return sizes, capped_targets | {
                source: rate * weight for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


def assert_matches_mix_targets(report, rows, tolerance):
    (sizes, targets), sampled_words = expected_targets(rows), Counter()
    expected_sizes = Counter((doc_id, count_words(text)) for doc_id, text, _ in rows)
    assert Counter((row.doc_id, row["size"]) for row in report) == expected_sizes
    for row in report:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row["size"]
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= tolerance
        for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(10)
    sources = rng.choices(
        ["web", "Web", "books", "é", "", None], [20, 3, 6, 1, 2, 4], k=150
    )
    rows = [
        (n, random_text(rng, rng.randrange(1, 60)), source)
        for n, source in enumerate(sources)
    ]
    rows += [
        (200 + n, text, "web")
        for n, text in enumerate([*EDGE_CASE_TEXTS, random_text(rng, 3000)])
    ]
    rows += [(300, "three small words", "tiny")] * 2 + [
        (301, None, "void"),
        (None, "no id", "é"),
    ]
    return [*rows, *rows[:9]]


@pytest.fixture(scope="module")
def mix(scattered, rows):
    return plan_mix(
        with_clashing_columns(documents(scattered, rows, DOCS_SCHEMA)), block_words=8
    )


def test_source_totals_are_within_one_block_of_targets(mix, rows):
    report = mix.taken().collect()
    assert_matches_mix_targets(report, rows, tolerance=8)
    assert [row.taken for row in report if row.source == "tiny"] == [9, 9]
    truncated_counts = Counter(
        row.source for row in report if row["size"] and row.taken % row["size"]
    )
    assert max(truncated_counts.values()) == 1


def test_mixed_documents_match_planned_word_counts(scattered, mix, rows):
    mixed_df = mix.apply(with_clashing_columns(documents(scattered, rows, DOCS_SCHEMA)))
    word_count_diff = Counter()
    texts = {doc_id: text for doc_id, text, _ in rows}
    for doc_id, text in sorted_rows(mixed_df, "doc_id", "text"):
        assert texts[doc_id].startswith(text)
        word_count_diff[doc_id] += count_words(text)
    for row in mix.taken().collect():
        word_count_diff[row.doc_id] -= row.taken
    assert not any(word_count_diff.values()) and keeps_clashing_columns(mixed_df)


def test_preserves_thousands_of_duplicate_rows(spark):
    docs_df = documents(
        spark, [(1, "two words", "web")] * 2_500 + [(2, "one", "web")], DOCS_SCHEMA
    )
    assert sorted_rows(plan_mix(docs_df, block_words=1).apply(docs_df)) == sorted_rows(
        docs_df
    )


def test_sampling_depends_on_seed_not_row_order(spark, mix, rows):
    docs_df = documents(spark, reversed(rows), DOCS_SCHEMA)
    assert sorted_rows(plan_mix(docs_df, block_words=8).taken()) == sorted_rows(
        mix.taken()
    )
    assert sorted_rows(plan_mix(docs_df, block_words=8, seed=1).taken()) != sorted_rows(
        mix.taken()
    )


def test_shard_quotas_match_sainte_lague_apportionment(scattered):
    weights = {"a": 53, "b": 23, "c": 17, None: 7}
    rows = [
        (n, "word " * 40, source)
        for n, source in enumerate([*weights, "unweighted"] * 5)
    ]
    docs_df = documents(scattered, rows, DOCS_SCHEMA)
    mix_plan = plan_mix(docs_df, weights, budget=0.5, block_words=10, shard_blocks=7)
    block_counts, expected = Counter(), Counter()
    for block_idx in range(50):
        next_source = max(
            weights, key=lambda source: weights[source] / (2 * block_counts[source] + 1)
        )
        block_counts[next_source] += 1
        expected[block_idx // 7, next_source] += 1
    quotas = {
        (shard, source): counts
        for shard, source, *counts in mix_plan.quotas().collect()
    }
    assert quotas == {key: [blocks, 10 * blocks] for key, blocks in expected.items()}


def test_report_matches_targets_for_full_corpus(spark, sample):
    rows = read_stored_rows(sample, "documents", "doc_id", "text", "source")
    assert_matches_mix_targets(
        queries.source_mix(spark, sample).collect(), rows, tolerance=20
    )
