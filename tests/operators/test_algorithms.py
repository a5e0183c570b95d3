"""Test the similarity join, matching, connected components and Bloom filter against brute force."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from coldtally.operators.bloom import build_bloom_filter, filter_definitely_absent
from coldtally.operators.graph import connected_components
from coldtally.operators.grouping import create_literal_df
from coldtally.operators.matching import greedy_matching
from coldtally.operators.similarity import join_within_one_edit
from tests.support.results import sort_rows, sorted_rows


def test_one_edit_join_matches_brute_force(spark):
    words = [
        "".join(letters) for size in range(5) for letters in product("AB1", repeat=size)
    ]
    rows = [(group, word) for group in (1, 2) for word in words[group - 1 :: group]]
    left = create_literal_df(
        spark, [*rows, (1, None), (1, "A" * 400 + "B")], "g int, a string"
    )
    right = create_literal_df(
        spark, [*rows, (3, "A"), (1, "A" * 401)], "g int, b string"
    )
    all_pairs = left.join(right, "g").withColumn("distance", F.levenshtein("a", "b"))
    expected = all_pairs.filter("distance <= 1 AND a != '' AND b != ''")
    assert sorted_rows(
        join_within_one_edit(left, right, ["g"], "a", "b")
    ) == sorted_rows(expected)


@pytest.mark.parametrize("groups", [1, 500])
def test_one_edit_join_does_not_shuffle_full_row_per_character(scattered, groups):
    def get_shuffle_write_bytes() -> int:
        context = scattered.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorList(True).head().totalShuffleWrite()

    # Synthetic random payloads, too large for shuffle compression to hide duplicate copies.
    rng = random.Random(3)
    row_count = 100
    payload_size = 70_000
    rows = [(n % groups, rng.randbytes(10).hex()) for n in range(row_count)]
    wide_rows = [(*row, rng.randbytes(payload_size)) for row in rows]
    left = create_literal_df(scattered, wide_rows, "g int, a string, note binary")
    right = create_literal_df(
        scattered, [(g, text[1:]) for g, text in rows], "g int, b string"
    )
    bytes_before = get_shuffle_write_bytes()
    assert (
        len(join_within_one_edit(left, right, ["g"], "a", "b").collect()) == row_count
    )
    assert get_shuffle_write_bytes() - bytes_before < 6 * row_count * payload_size


@pytest.mark.parametrize("max_walk", [1, 20, 1_000])
def test_matching_equals_sequential_greedy_for_any_max_walk(spark, max_walk):
    rng = random.Random(2)
    edges = {
        (rng.choice("aaaabc"), rng.randrange(25), rng.randrange(25)) for _ in range(200)
    }
    candidates = [(*edge, rng.randrange(2)) for edge in sorted(edges)]
    expected = []
    for group, left, right, cost in sorted(
        candidates, key=lambda c: (c[3], c[1], c[2])
    ):
        if not any(g == group and (a == left or b == right) for g, a, b, _ in expected):
            expected.append((group, left, right, cost))
    df = create_literal_df(spark, candidates, "g string, a int, b int, cost int")
    assert sorted_rows(
        greedy_matching(df, "g", "a", "b", "cost", max_walk)
    ) == sort_rows(expected)


def test_connected_components_of_long_chain_ring_star_and_pair(spark):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(300)]
    ring = [(f"r{n}", f"r{(n + 1) % 9}") for n in range(9)]
    star = [(f"s{n}", "s") for n in range(200)]
    edges = chain + ring + star + [("p1", "p2"), ("p2", "p1"), ("p1", "p2")]
    actual = sorted_rows(
        connected_components(
            create_literal_df(spark, edges, "node string, other string")
        )
    )
    assert sorted(node for node, _ in actual) == sorted(
        {node for edge in edges for node in edge}
    )
    assert all(node[0] == component[0] for node, component in actual)
    assert len({component for _, component in actual}) == 4


def test_bloom_filter_has_few_false_positives_and_no_false_negatives(spark):
    keys = spark.range(200_000).selectExpr("id", "string(id) AS key")
    bloom, blocks = build_bloom_filter(keys.filter("id < 100000"), ["key"])
    absent = filter_definitely_absent(keys, ["key"], bloom, blocks)
    min_id, absent_count = absent.agg(F.min("id"), F.count("*")).first()
    assert min_id >= 100_000 and absent_count > 99_700
