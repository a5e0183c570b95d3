"""Allow or block URLs using an explicit rule list and rules mined from labelled URLs."""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from coldtally.functions.text import or_empty
from coldtally.llm.columns import let, lower_ascii, with_struct_fields
from coldtally.storage.scratch import pin, unpin

ALLOW, BLOCK = "allow", "block"

#: Lower bound for ``min_support``, which keeps rare tokens out of the broadcast rules.
MIN_SUPPORT = 0.001

# Maximum partial counts per output batch, regardless of how many a single URL generates.
_MAX_BUFFERED_COUNTS = 10_000


class ListedRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, with ``path`` as a path prefix."""

    verdict: str
    host: str
    path: str = "/"


class LearnedRule(NamedTuple):
    """An association rule for URLs containing all ``tokens``, with its training metrics."""

    tokens: tuple[str, ...]
    verdict: str
    confidence: float
    support: float


def classify_urls(
    pages: DataFrame,
    listed_rules: Sequence[ListedRule],
    learned_rules: Sequence[LearnedRule] = (),
) -> DataFrame:
    """Add the ``verdict``, ``host``, ``path`` and matching rules for each ``url``.

    The longest matching listed ``rule`` takes precedence, with ties broken by list order. The
    fallback is the first matching ``learned_rule``, reported with its ``confidence``. If neither
    matches, the URL is allowed. A null URL, or one without ``://``, has an empty host and path and
    matches no rule.
    """
    url = F.col("url")

    def build_fields(matches: Column) -> Column:
        listed_rule = matches["listed"]
        learned_rule = matches["learned"]
        verdict = F.coalesce(listed_rule.verdict, learned_rule.verdict, F.lit(ALLOW))
        learned_fields = (
            learned_rule.rule.alias("learned_rule"),
            learned_rule.confidence,
        )
        return F.struct(
            extract_host(url),
            extract_path(url),
            listed_rule.rule,
            verdict,
            *learned_fields,
        )

    learned_match = _match_first_learned_rule(pages.sparkSession, url, learned_rules)
    matches = F.struct(
        match_longest_rule(url, listed_rules).alias("listed"),
        learned_match.alias("learned"),
    )
    output_columns = ["host", "path", "rule", "verdict", "learned_rule", "confidence"]
    return with_struct_fields(pages, let(matches, build_fields), output_columns)


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.01,
    min_confidence: float = 0.9,
    min_urls: int = 5,
) -> list[LearnedRule]:
    """Mine association rules from all (``url``, ``verdict``) rows.

    Rules are ranked by confidence, then support. Each must correctly classify at least a
    ``min_support`` fraction of all rows, ``min_urls`` rows, and a ``min_confidence`` fraction of the
    rows it matches. Rules shadowed by a higher-ranked, more general rule are pruned. Duplicate rows
    are counted separately. Rows whose verdict is null or anything but allow or block are ignored,
    and empty input produces no rules. All URL tokens are considered, and rule length is unlimited.
    """
    if not MIN_SUPPORT <= min_support <= 1:
        raise ValueError(f"min_support must lie between {MIN_SUPPORT} and 1")
    valid_rows = labelled_urls.filter(F.col("verdict").isin(ALLOW, BLOCK))
    examples = pin(
        valid_rows.select(tokenize_url(F.col("url")).alias("tokens"), "verdict")
    )
    total = examples.count()
    min_hits = max(min_support * total, min_urls)
    rules = [
        LearnedRule(tuple(tokens), verdict, hits / (hits + misses), hits / total)
        for tokens, verdict, hits, misses in _find_frequent_rules(examples, min_hits)
        if hits / (hits + misses) >= min_confidence
    ]
    unpin(examples)
    rules.sort(
        key=lambda rule: (-rule.confidence, -rule.support, len(rule.tokens), rule)
    )
    index = RuleIndex([rule.tokens for rule in rules])
    return [
        rule
        for rank, rule in enumerate(rules)
        if min(index.fitting(rule.tokens)) == rank
    ]


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to a ``/``, ``?`` or ``#``."""
    return lower_ascii(F.regexp_extract(or_empty(url), "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to a ``?`` or ``#``."""
    return F.regexp_extract(or_empty(url), "://[^/?#]*([^?#]*)", 1)


def match_longest_rule(url: Column, rules: Sequence[ListedRule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching listed rule, or null if none."""

    def select_rule(parts: Column) -> Column:
        matches = (
            F.when(
                parts[0].endswith(f".{rule.host}") & parts[1].startswith(rule.path),
                F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
            )
            for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
        )
        return F.coalesce(*matches, F.lit(None)).cast(
            "struct<rule: string, verdict: string>"
        )

    return let(
        F.array(F.concat(F.lit("."), extract_host(url)), extract_path(url)), select_rule
    )


def tokenize_url(url: Column) -> Column:
    """Return distinct host, path and query tokens such as ``host:casino``, excluding numbers."""

    def extract_tokens(part: str, text: Column) -> Column:
        words = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{part}:"), word))

    query = F.regexp_extract(or_empty(url), r"://[^?#]*(?:\?([^#]*))?", 1)
    parts = {"host": extract_host(url), "path": extract_path(url), "query": query}
    return F.array_distinct(
        F.concat(*(extract_tokens(*part) for part in parts.items()))
    )


class RuleIndex:
    """An inverted index that keys each itemset by its least frequent token."""

    def __init__(self, itemsets: Sequence[Sequence[str]]):
        token_counts = Counter(token for tokens in itemsets for token in tokens)
        self._postings = defaultdict(list)
        for index, tokens in enumerate(itemsets):
            self._postings[min(tokens, key=token_counts.get)].append(
                (index, frozenset(tokens))
            )

    def fitting(self, tokens: Sequence[str]) -> list[int]:
        """Return the indices of the itemsets that are subsets of ``tokens``."""
        token_set = frozenset(tokens)
        candidates = (
            entry for token in token_set for entry in self._postings.get(token, ())
        )
        return [index for index, itemset in candidates if itemset <= token_set]


def _find_frequent_rules(examples: DataFrame, min_hits: float) -> list[Row]:
    """Find the rules with at least ``min_hits`` hits and no redundant token.

    Returns (``tokens``, ``verdict``, ``hits``, ``misses``) rows. Hits are matching URLs with the
    rule's verdict, and misses are those with the opposite one. A token is redundant if removing it
    adds no misses. The shorter rule then ranks higher whatever tokens are added to both, so the
    longer one can safely be pruned. This avoids enumerating every combination of tokens that always
    co-occur. Each pass over the examples extends the rules by one token, as in Apriori.
    """

    def aggregate_frequent(counts: DataFrame, *keys: str) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("hits", "misses"))
        return (
            counts.groupBy("tokens", "verdict", *keys)
            .agg(*sums)
            .filter(F.col("hits") >= min_hits)
        )

    is_hit = (F.col("label") == F.col("verdict")).cast("int")
    singleton_counts = (
        examples.select(
            F.explode("tokens").alias("token"), F.col("verdict").alias("label")
        )
        .withColumn("verdict", F.explode(F.lit([ALLOW, BLOCK])))
        .withColumns({"tokens": F.array("token"), "hits": is_hit, "misses": 1 - is_hit})
    )
    level_rules = aggregate_frequent(singleton_counts).collect()
    frequent_rules = list(level_rules)
    extendable_rules = defaultdict(dict)
    while frontier := [rule for rule in level_rules if rule.misses]:
        for rule in frontier:
            extendable_rules[rule.verdict][tuple(rule.tokens)] = rule.misses
        candidates = _count_candidate_rules(
            examples, extendable_rules, len(frontier[0].tokens) + 1
        )
        level_rules = (
            aggregate_frequent(candidates, "to_beat")
            .filter("misses < to_beat")
            .drop("to_beat")
            .collect()
        )
        frequent_rules += level_rules
    return frequent_rules


def _count_candidate_rules(
    examples: DataFrame, extendable_rules: dict[str, dict], size: int
) -> DataFrame:
    """Compute partial counts for rules of ``size`` tokens whose sub-rules are all extendable.

    ``extendable_rules`` holds miss counts by verdict and tokens. ``to_beat`` is the lowest miss
    count among a candidate's sub-rules.
    """
    rules_bc = examples.sparkSession.sparkContext.broadcast(extendable_rules)
    count_fields = dict.fromkeys(["to_beat", "hits", "misses"], pa.int64())
    arrow_type = pa.struct(
        {"tokens": pa.list_(pa.string()), "verdict": pa.string(), **count_fields}
    )

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rule_tokens = {
            token
            for misses in rules_bc.value.values()
            for tokens in misses
            for token in tokens
        }
        for batch in batches:
            baskets = (
                tuple(sorted(rule_tokens.intersection(url_tokens)))
                for url_tokens in batch["tokens"].to_pylist()
            )
            basket_counts = Counter(zip(baskets, batch["verdict"].to_pylist()))
            counts = (
                (
                    tokens,
                    verdict,
                    min_misses,
                    n_urls * (label == verdict),
                    n_urls * (label != verdict),
                )
                for (basket, label), n_urls in basket_counts.items()
                for verdict, misses in rules_bc.value.items()
                for tokens, min_misses in _generate_candidate_itemsets(
                    basket, misses, size
                )
            )
            while rows := list(islice(counts, _MAX_BUFFERED_COUNTS)):
                yield pa.RecordBatch.from_struct_array(pa.array(rows, arrow_type))

    schema = "tokens array<string>, verdict string, to_beat bigint, hits bigint, misses bigint"
    return examples.mapInArrow(count_candidates, schema)


def _generate_candidate_itemsets(
    basket: Sequence[str],
    misses: dict[tuple, int],
    size: int,
    prefix: tuple[str, ...] = (),
) -> Iterator[tuple[tuple[str, ...], int]]:
    """Yield sorted itemsets whose subsets all have ``misses``, with the lowest such miss count."""
    if len(prefix) + 1 < size:
        basket = [token for token in basket if (*prefix, token) in misses]
        for i, token in enumerate(basket):
            yield from _generate_candidate_itemsets(
                basket[i + 1 :], misses, size, (*prefix, token)
            )
        return
    for token in basket:
        tokens = (*prefix, token)
        if min_misses := min(
            misses.get(subset, 0) for subset in combinations(tokens, size - 1)
        ):
            yield tokens, min_misses


def _match_first_learned_rule(
    spark: SparkSession, url: Column, rules: Sequence[LearnedRule]
) -> Column:
    """Return the first learned rule that matches the URL, or null if none does."""
    rules_bc = spark.sparkContext.broadcast([tuple(rule) for rule in rules])
    arrow_type = pa.struct(
        {"rule": pa.string(), "verdict": pa.string(), "confidence": pa.float64()}
    )

    @F.arrow_udf("rule string, verdict string, confidence double")
    def match_first_rule(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = RuleIndex([rule[0] for rule in rules_bc.value])
        rule_structs = pa.array(
            [(" & ".join(rule[0]), *rule[1:3]) for rule in rules_bc.value], arrow_type
        )
        for batch in batches:
            match_indices = (
                min(index.fitting(tokens), default=None) for tokens in batch.to_pylist()
            )
            yield rule_structs.take(pa.array(match_indices, pa.int32()))

    return match_first_rule(tokenize_url(url))
