"""Test listed and learned URL rules. All hosts are synthetic test data."""

import random
import re
from collections import Counter
from itertools import combinations, product

import pytest

from coldtally.llm import queries
from coldtally.llm.definitions import load_sql
from coldtally.llm.url_filter import ListedRule, classify_urls, mine_rules
from tests.llm.support import (
    documents,
    keeps_clashing_columns,
    run_sql,
    with_clashing_columns,
)
from tests.support.results import (
    assert_results_equal,
    sort_rows,
    physical_plan,
    sorted_rows,
)

LABELLED_URLS_SCHEMA = "url string, verdict string"


def labelled_urls(seed, count):
    """Yield labelled URLs with 2% label noise, blocking "bets" hosts and "free" combined with "pills"."""
    rng = random.Random(seed)
    for _ in range(count):
        host = rng.choice(["news", "shop", "free", "bets"])
        section = rng.choice(["pills", "a", "b"])
        should_block = host == "bets" or (host, section) == ("free", "pills")
        verdict = "block" if should_block != (rng.random() < 0.02) else "allow"
        domain = rng.choice(["test", "invalid"])
        yield f"https://{host}.{domain}/{section}/{rng.randrange(99)}", verdict


def test_parses_host_and_path_and_applies_longest_listed_rule(spark):
    cases = [
        (
            "H://WWW.Example.COM/en/?q=/",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "a://m.example.com/en/#b://c",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?x=/en/", "example.com", "", None, "allow"),
        ("http://net/es/a\nb", "net", "/es/a\nb", "net/es/", "block"),
        ("http://É.internet/es/", "É.internet", "/es/", None, "allow"),
        ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
        (
            f"x://a.net/fr/{'y/' * 50_000}",
            "a.net",
            f"/fr/{'y/' * 50_000}",
            "net/fr/",
            "block",
        ),
        *(
            (url, "", "", None, "allow")
            for url in (None, None, "", "example.com/en/", "://")
        ),
    ]
    pages = with_clashing_columns(
        documents(spark, [case[:1] for case in cases], "url string")
    )
    classified = classify_urls(pages, queries.URL_RULES)
    assert sorted_rows(
        classified, "url", "host", "path", "rule", "verdict"
    ) == sort_rows(cases)
    assert keeps_clashing_columns(classified, "verdict")


@pytest.fixture(scope="module")
def learned(spark):
    invalid_rows = [
        (None, None),
        ("https://bets.test/", None),
        ("https://bets.test/", "maybe"),
    ]
    return mine_rules(
        documents(
            spark, [*labelled_urls(8, 1000), *invalid_rows], LABELLED_URLS_SCHEMA
        ),
        0.03,
    )


def test_mined_rules_match_brute_force(learned):
    counts, itemset_counts = Counter(), Counter()
    for url, verdict in labelled_urls(8, 1000):
        _, host, domain, section = re.findall("[a-z]+", url)
        tokens = sorted([f"host:{host}", f"host:{domain}", f"path:{section}"])
        for itemset in (s for size in (1, 2, 3) for s in combinations(tokens, size)):
            counts[itemset, verdict] += 1
            itemset_counts[itemset] += 1
    rules = [
        (*key, n / itemset_counts[key[0]], n / 1000)
        for key, n in counts.items()
        if n >= 30
    ]
    rules = [rule for rule in rules if rule[2] >= 0.9]
    expected = [
        r
        for r in rules
        if not any(set(o[0]) < set(r[0]) and o[2] >= r[2] for o in rules)
    ]
    assert sorted(learned) == sorted(expected)
    assert (("host:free", "path:pills"), "block") in [rule[:2] for rule in learned]


def test_learned_rules_classify_unseen_urls_unless_listed_rule_matches(spark, learned):
    unseen = documents(spark, labelled_urls(9, 500), "url string, truth string")
    classified = classify_urls(
        unseen, [ListedRule("allow", "bets.test")], learned
    ).collect()
    unlisted = [row for row in classified if row.rule is None]
    assert sum(row.verdict == row.truth for row in unlisted) > 0.95 * len(unlisted)
    assert {row.verdict for row in classified if row.rule} == {"allow"}


def test_mining_avoids_combinatorial_explosion_on_frequent_long_url(spark):
    long_url = "https://spam.test/" + "/".join(
        map("".join, product("abcdefg", repeat=2))
    )
    rows = [(long_url, "block")] * 100 + [("https://fine.test/", "allow")] * 200
    rules = mine_rules(documents(spark, rows, LABELLED_URLS_SCHEMA))
    assert [len(rule.tokens) for rule in rules] == [1] * (7 * 7 + 2)
    classified = classify_urls(
        documents(spark, set(rows), "url string, truth string"), [], rules
    )
    assert all(row.verdict == row.truth for row in classified.collect())


def test_each_token_of_frequent_long_url_yields_a_rule(spark):
    rows = [("https://m.free-bets.net/es/live/casino/bonus/poker", "block")] * 300
    rows += [("https://news.com/home", "allow")] * 700
    rules = mine_rules(documents(spark, rows, LABELLED_URLS_SCHEMA))
    assert (("path:poker",), "block", 1.0, 0.3) in rules
    unseen = documents(spark, [("https://other.org/poker",)], "url string")
    assert classify_urls(unseen, [], rules).first().verdict == "block"


def varied_paths():
    rng = random.Random(5)
    for _ in range(150):
        words = sorted(rng.sample("abcdefghijklm", rng.randint(9, 11)))
        should_block = set("akm") <= set(words)
        yield words, "block" if should_block != (rng.random() < 0.05) else "allow"


def paths_that_need_ten_words():
    yield from [("abcdefghij", "block")] * 6
    yield from ((words, "allow") for words in combinations("abcdefghij", 9))


@pytest.mark.parametrize("paths", [varied_paths, paths_that_need_ten_words])
def test_mined_rules_for_long_urls_match_brute_force(spark, paths):
    def iter_subsets(tokens):
        return (
            s for size in range(len(tokens)) for s in combinations(tokens, size + 1)
        )

    counts = Counter()
    itemset_counts = Counter()
    rows = []
    for words, verdict in paths():
        rows.append((f"https://192.0.2.1/{'/'.join(words)}", verdict))
        for itemset in iter_subsets([f"path:{word}" for word in words]):
            counts[itemset, verdict] += 1
            itemset_counts[itemset] += 1
    candidates = {
        tokens: (tokens, verdict, n / itemset_counts[tokens], n / len(rows))
        for (tokens, verdict), n in counts.items()
        if n >= 5 and n / itemset_counts[tokens] >= 0.9
    }
    expected = [
        rule
        for tokens, rule in candidates.items()
        if all(
            candidates[s][2] < rule[2]
            for s in iter_subsets(tokens)
            if s != tokens and s in candidates
        )
    ]
    assert expected and sorted(
        mine_rules(documents(spark, rows, LABELLED_URLS_SCHEMA))
    ) == sorted(expected)


def test_number_of_frequent_tokens_is_not_capped(spark):
    words = list(map("".join, product("abcdefghij", repeat=4)))
    rows = [(f"https://192.0.2.1/{'/'.join(words)}", "block")] * 5
    rules = mine_rules(documents(spark, rows, LABELLED_URLS_SCHEMA))
    assert [rule.tokens for rule in rules] == [(f"path:{word}",) for word in words]


def test_report_matches_reference_sql_for_listed_rules(spark, sample):
    report = queries.url_filter(spark, sample)
    listed = report.selectExpr(
        *report.columns[:4], "if(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_results_equal(listed, run_sql(sample, load_sql("listed_url_verdicts")))
    assert set(sorted_rows(report, "verdict")) == {("allow",), ("block",)}
    assert "Exchange" not in physical_plan(report)
