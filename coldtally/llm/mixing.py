"""Mix corpus sources to target weights using Sainte-Laguë apportionment.

Each source's documents are shuffled with a seed into a word stream, which is repeated up to the
repeat limit and split into fixed-size blocks. A source's k-th block (zero-based) has the quotient
votes / (2k + 1). The blocks with the highest quotients are selected and assigned to shards in that
order, so every shard holds a whole number of blocks per source, close to that source's share.

The implementation uses only DataFrame functions. Sources and blocks are never collected to the
driver, and all running sums and ranks are range-partitioned to handle heavily skewed sources.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtally.functions.text import or_empty
from coldtally.llm.columns import NOT_SPACE, SPACE, text_digest
from coldtally.llm.joins import join_skewed_groups
from coldtally.operators.joins import lookup_join
from coldtally.operators.skew import shuffle_partitions
from coldtally.operators.windows import SplitWindow
from coldtally.storage.scratch import pin, unpin

#: Default words per block, reduced if an average source would get fewer than 1,000 blocks.
BLOCK_WORDS = 2048
_BLOCKS_PER_SOURCE = 1000
_BUNDLE_SIZE = 1024

#: Weights keyed by source name, or a sequence assigned round-robin to sorted sources (nulls last).
Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan describing which word ranges of each document are included in a mix.

    ``documents`` has one row per input row. ``pieces`` has one row per document segment in a
    selected block, with its ``shard``, the block's position in the mix (``seat``), the pass over
    the source (``repeat``), its word offset (``first_word``) and its word count (``words``).
    """

    documents: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return each document's size, its source's size and target, and its sampled word count."""
        word_counts = self.pieces.groupBy("row_no").agg(F.sum("words").alias("taken"))
        columns = [
            "doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
        ]
        return self.documents.join(word_counts, "row_no", "left").select(
            *columns, "source"
        )

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` and ``words`` per shard and source."""
        aggs = F.count_distinct("seat").alias("blocks"), F.sum("words").alias("words")
        return self.pieces.groupBy("shard", "source").agg(*aggs)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the selected documents, with one row for each time a document is sampled.

        If a source's quota ends inside a document, that copy's ``text`` is truncated there.
        """
        copies = self.pieces.groupBy("key", "row_no", "repeat", "size").agg(
            F.sum("words").alias("words")
        )
        # Duplicate input rows share a key, so count them here and replicate them after the join.
        copy_counts = copies.groupBy("key", "size", "words").count()
        unique_docs = docs.select(
            _row_key(), F.struct("*").alias("row")
        ).dropDuplicates(["key"])
        words = F.regexp_extract_all(
            "row.text", F.lit(f"{SPACE}*+{NOT_SPACE}++|{SPACE}++"), 0
        )
        truncated = F.array_join(F.slice(words, 1, F.col("words").cast("int")), "")
        text = F.when(F.col("words") < F.col("size"), truncated).otherwise(
            F.col("row.text")
        )
        row = F.col("row").withField("text", text).alias("row")

        # Split large copy counts into bundles so that no single task explodes all copies of a row.
        regular_df = unique_docs.join(
            copy_counts.filter(F.col("count") <= _BUNDLE_SIZE), "key"
        ).select(row, "count")
        remaining = F.explode(
            F.sequence("count", F.lit(1), F.lit(-_BUNDLE_SIZE))
        ).alias("count")
        skewed_df = unique_docs.join(
            copy_counts.filter(F.col("count") > _BUNDLE_SIZE), "key"
        ).select(row, remaining)
        copy_index = F.explode(
            F.sequence(F.lit(1), F.least("count", F.lit(_BUNDLE_SIZE)))
        )
        bundles = skewed_df.repartition(shuffle_partitions(docs.sparkSession), "count")
        return regular_df.union(bundles).select("row", copy_index).select("row.*")


def plan_mix(
    docs: DataFrame,
    weights: Weights = (1, 2, 3),
    budget: float = 1.0,
    max_repeats: int = 3,
    block_words: int | None = None,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus word count, using ``source`` and ``text``.

    The budget is allocated to sources by weight. Targets are capped at ``max_repeats`` times the
    source size, and the excess is redistributed to other sources up to their caps. Each source
    meets its target to within about one block, and its documents' sample counts differ by at most 1.

    Null is treated as a separate source, and sources without a weight are excluded. Null and blank
    texts have no words and are never sampled. Duplicate rows are counted separately. The plan is
    deterministic for the given rows and seed, regardless of row order or partitioning.
    """
    if (
        budget < 0
        or min(max_repeats, shard_blocks, 1 if block_words is None else block_words) < 1
    ):
        raise ValueError(
            "the budget must not be negative, and repeats and sizes must be positive"
        )
    word_count = F.regexp_count(or_empty("text"), F.lit(f"{NOT_SPACE}+")).cast("bigint")
    doc_sizes = pin(
        docs.select("doc_id", "source", _row_key(), word_count.alias("size"))
    )
    sources = _allocate_targets(
        _assign_source_weights(doc_sizes, weights), budget, max_repeats
    )
    num_sources, target_words = sources.agg(
        F.count_if(F.col("target") > 0), F.sum("target")
    ).first()
    auto_block_words = int(
        (target_words or 0) / max(num_sources, 1) / _BLOCKS_PER_SOURCE
    )
    block_words = block_words or min(max(auto_block_words, 1), BLOCK_WORDS)

    shuffled_window = SplitWindow(
        doc_sizes, ["source"], [F.xxhash64(F.lit(seed), "key"), "key"]
    )
    doc_offsets = pin(shuffled_window.running_sums(end="size"))
    with_targets = join_skewed_groups(doc_offsets, sources, ["source"], "rows")
    documents = pin(with_targets.withColumn("row_no", F.monotonically_increasing_id()))

    # Round up for sources at their repeat limit to include the final partial block.
    target_blocks = F.col("target") / block_words
    is_capped = F.col("target") >= max_repeats * F.col("source_size")
    votes = F.when(is_capped, F.ceil(target_blocks)).otherwise(target_blocks)
    num_seats = round(sources.agg(F.sum(votes)).first()[0] or 0)
    pieces = _split_at_block_boundaries(
        documents.withColumn("votes", votes), max_repeats, block_words
    )
    seats = _apportion_blocks(pieces.filter("opens_block"), num_seats)
    selected_pieces = lookup_join(pieces, seats, ["source", "block"], "inner").select(
        *(
            "row_no",
            "key",
            "doc_id",
            "source",
            "size",
            "repeat",
            "first_word",
            "words",
            "seat",
        ),
        F.expr(f"seat div {shard_blocks} AS shard"),
    )
    plan = MixPlan(documents, pin(selected_pieces))
    unpin(doc_sizes, sources, doc_offsets)
    return plan


def _row_key() -> Column:
    """Build a row key by hashing ``doc_id``, ``source`` and ``text``, ignoring other columns."""
    return text_digest(
        F.to_json(F.struct("doc_id", "source", F.xxhash64("text")))
    ).alias("key")


def _assign_source_weights(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    values = list(
        map(float, weights.values() if isinstance(weights, Mapping) else weights)
    )
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    aggs = F.sum("size").alias("source_size"), F.count("*").alias("rows")
    sources = doc_sizes.groupBy("source").agg(*aggs)
    if isinstance(weights, Mapping):
        entries = (
            pair for pair in zip(weights, values, strict=True) if pair[0] is not None
        )
        weight_map = F.create_map(*map(F.lit, chain(*entries))).cast(
            "map<string, double>"
        )
        weight = F.when(F.isnull("source"), weights.get(None)).otherwise(
            weight_map[F.col("source")]
        )
        return sources.withColumn("weight", F.zeroifnull(weight))
    weight_index = ((F.col("place") - 1) % len(values)).cast("int")
    ranked = SplitWindow(sources, [], [F.asc_nulls_last("source")]).row_number("place")
    return ranked.withColumn("weight", F.lit(values)[weight_index]).drop("place")


def _allocate_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Set each source's ``target`` to min(limit, rate * weight), at the rate that uses the budget.

    Sources reach their limit in order of limit / weight. Assuming that all preceding sources are
    capped gives a lower bound on the rate, which is exact for the first uncapped source.
    """
    limit = F.when(F.col("weight") > 0, max_repeats * F.col("source_size")).otherwise(0)
    with_limits = sources.withColumn("limit", limit)
    window = SplitWindow(with_limits, [], [F.try_divide("limit", "weight"), "source"])
    total_size, total_weight = window.rows.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    remaining_budget = budget * (total_size or 0) - (F.col("limits") - F.col("limit"))
    remaining_weight = (total_weight or 0.0) - (F.col("weights") - F.col("weight"))
    cumulative = window.running_sums(limits="limit", weights="weight").filter(
        "weight > 0"
    )
    rate = (
        cumulative.agg(F.max(F.try_divide(remaining_budget, remaining_weight))).first()[
            0
        ]
        or 0.0
    )
    target = F.least(F.col("limit").cast("double"), rate * F.col("weight"))
    return pin(
        window.rows.select("source", "source_size", "rows", target.alias("target"))
    )


def _split_at_block_boundaries(
    documents: DataFrame, max_repeats: int, block_words: int
) -> DataFrame:
    """Split every repeat of each document at its source's block boundaries."""
    block_range_sql = (
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})"
    )
    block_start = F.col("block") * block_words - F.col("start")
    first_word = F.greatest(block_start, F.lit(0))
    return (
        documents.filter("size > 0 AND votes > 0")
        .withColumn("repeat", F.explode(F.lit(list(range(max_repeats)))))
        .withColumn("start", F.expr("repeat * source_size + end - size"))
        .withColumn("block", F.explode(F.expr(block_range_sql)))
        .withColumn("first_word", first_word)
        .withColumn("words", F.least(block_start + block_words, "size") - first_word)
        .withColumn("opens_block", block_start >= 0)
    )


def _apportion_blocks(blocks: DataFrame, num_seats: int) -> DataFrame:
    """Select the top ``num_seats`` blocks by quotient, with their zero-based rank as ``seat``."""
    quotients = blocks.selectExpr(
        "source", "block", "votes / (2 * block + 1) AS quotient"
    )
    order_by = [F.desc("quotient"), F.asc_nulls_last("source"), "block"]
    ranked = (
        SplitWindow(quotients, [], order_by)
        .row_number("rank")
        .filter(F.col("rank") <= num_seats)
    )
    return ranked.selectExpr("source", "block", "rank - 1 AS seat")
