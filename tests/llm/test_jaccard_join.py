"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coldtally.llm import queries
from coldtally.llm.batches import lengths_to_offsets
from coldtally.llm.definitions import get_reference_sql
from coldtally.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from coldtally.llm.tiles import (
    overlap_upper_bounds,
    build_bitmap_signatures,
    find_spanning_links,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_clashing_columns,
    lower_ascii,
    random_text,
    run_sql,
    with_clashing_columns,
)
from tests.support.plans import find_antipatterns, capture_plans
from tests.support.results import assert_results_equal, sort_rows, sorted_rows

HASHES = st.sets(st.integers(-300, 300), min_size=1, max_size=60)


def all_pairs(rows, shingle_size=5, min_percent=80):
    """Return the shingle count, connected component ID and link count of each row."""
    shingle_sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    components, link_counts = list(range(len(rows))), Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= min_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            components = [
                components[a] if component == components[b] else component
                for component in components
            ]
            link_counts.update([a, b])
    return [len(shingles) for shingles in shingle_sets], components, link_counts


def expected_report(rows, *parameters):
    sizes, components, _ = all_pairs(rows, *parameters)
    for (doc_id, _), size, component in zip(rows, sizes, components):
        member_ids = [
            row[0] for row, other in zip(rows, components) if other == component
        ]
        yield doc_id, size, min(set(member_ids) - {None}, default=None), len(member_ids)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)

    def mutate_text(text, n_edits):
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
        return " ".join(words)

    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "one two",
        "ONE\ttwo ",
        "two one",
        "one two three",
        "É b",
        "é b",
    ]
    # Near-threshold clusters, transitive chains, and prefixes straddling the threshold and band edges.
    for base in (random_text(rng, size) for size in (30, 64, 70, 130)):
        texts += [mutate_text(base, rng.randrange(1, 4)) for _ in range(45)]
    chain = random_text(rng, 400).split()
    long_text = random_text(rng, 30_000)
    footer = random_text(rng, 60)
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    for sizes in ((4, 5), (52, 65), (51, 65), (63, 64), (104, 130), (103, 130)):
        words = random_text(rng, 140).split()
        texts += [" ".join(words[: size + 4]) for size in sizes]
    texts += [
        long_text,
        mutate_text(long_text, 200),
        *(f"{random_text(rng, n)} {footer}" for n in range(2, 40)),
    ]
    texts += ["again " * 9, "again " * 50, *[texts[20]] * 30]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    return [
        *rows,
        *rows[:10],
        (None, footer),
        (None, "only without an id"),
        (7, "a second seven"),
    ]


@settings(deadline=None, database=None)
@given(HASHES, HASHES, st.integers(1, 7))
def test_bitmaps_never_underestimate_overlap(left, right, band):
    sizes = np.array([len(left), len(right)])
    bitmaps = build_bitmap_signatures(
        np.array([*left, *right]), lengths_to_offsets(sizes), band
    )
    assert (
        len(left & right)
        <= overlap_upper_bounds(bitmaps, sizes, 0, np.array([1]))[0]
        <= min(sizes)
    )


def test_tile_of_near_duplicates_yields_spanning_tree():
    shingle_sets = pa.array(
        [[*range(100), 1000 + n] for n in range(200)] + [list(range(50, 150))]
    )
    assert (
        len(find_spanning_links(shingle_sets, np.arange(201), band=7, min_percent=80))
        == 199
    )


@pytest.mark.parametrize(
    "words, percent, block_sets", [(5, 80, 128), (5, 80, 3), (2, 45, 8)]
)
def test_components_match_brute_force(scattered, rows, words, percent, block_sets):
    docs_df = with_clashing_columns(documents(scattered, rows))
    actual = sorted_rows(find_near_duplicates(docs_df, words, percent, block_sets))
    assert actual == sort_rows(expected_report(rows, words, percent))


@pytest.mark.parametrize("words, percent, block_sets", [(5, 80, 128), (2, 45, 8)])
def test_every_link_is_counted_once(spark, rows, words, percent, block_sets):
    docs_df = with_clashing_columns(documents(spark, rows))
    actual = sorted_rows(
        find_near_duplicates(docs_df, words, percent, block_sets, count_links=True)
    )
    expected = expected_report(rows, words, percent)
    link_counts = all_pairs(rows, words, percent)[2]
    assert actual == sort_rows((*row, link_counts[n]) for n, row in enumerate(expected))


def test_empty_input_has_no_links(spark):
    assert (
        sorted_rows(
            find_near_duplicates(documents(spark, []), count_links=True), "n_links"
        )
        == []
    )


def test_keeps_exactly_one_row_per_component(spark, rows):
    deduped_df = drop_near_duplicates(with_clashing_columns(documents(spark, rows)))
    min_ids = {
        component: row[2]
        for row, component in zip(expected_report(rows), all_pairs(rows)[1])
    }
    actual = sorted_rows(deduped_df, "doc_id", "text")
    assert Counter(doc_id for doc_id, _ in actual) == Counter(min_ids.values())
    assert set(actual) <= set(rows) and len(set(all_pairs(actual)[1])) == len(actual)
    assert keeps_clashing_columns(deduped_df)


def test_report_counts_direct_links_only(spark, tmp_path):
    words = [f"w{n}" for n in range(28)]
    texts = [" ".join(words[start : start + 24]) for start in (0, 2, 4, 4)] + [
        "alone",
        None,
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report_df = queries.jaccard_groups(spark, tmp_path)
    expected = [(0, 4, 1), (1, 4, 3), (2, 4, 2), (3, 4, 2), (4, 1, 0), (5, 1, 0)]
    assert sorted_rows(report_df, "doc_id", "component_size", "n_links") == expected


def test_report_matches_reference_sql_without_recomputing_shingles(spark, sample):
    expected = run_sql(sample, get_reference_sql(queries.jaccard_groups))
    plans = capture_plans(
        spark,
        lambda: assert_results_equal(queries.jaccard_groups(spark, sample), expected),
    )
    assert max(plan.count("ArrowEvalPython") for plan in plans) == 1
    assert find_antipatterns(plans) == []
