"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Sets are compared in size-banded tiles, where bitmaps bound the overlap before it is counted. To
keep the tiles small, three steps first prune pairs that provably need no comparison:

1. Exact duplicates are collapsed into one set.
2. Sets with too many unshared shingles to reach the threshold are dropped.
3. Prefix filtering: with shingles ordered rarest first, similar sets must share one of their first
   few. Boilerplate sorts last, so it generates no candidate pairs.

Nothing is sampled or capped. The only approximation is that shingles are stored as 64-bit hashes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldtally.functions.text import or_empty
from coldtally.llm.batches import small_batches
from coldtally.llm.columns import NOT_SPACE, text_digest
from coldtally.llm.joins import join_skewed_groups
from coldtally.llm.shingles import shingle_set
from coldtally.llm.tiles import (
    BLOCK_SETS,
    CELL_KEYS,
    find_similar_components,
    count_linked_duplicates,
    size_band,
)
from coldtally.storage.scratch import freeing_shuffles, pin, unpin


def find_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 5,
    min_percent: int = 80,
    block_sets: int = BLOCK_SETS,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for every row.

    Two documents are linked if their sets of ``shingle_size``-word shingles have a Jaccard
    similarity of at least ``min_percent``. The component id is the smallest id in the document's
    connected component, and is null only if all its ids are. Null and blank texts have no shingles
    and no links. Links depend only on the text, even for rows with the same id.

    ``count_links`` adds ``n_links``, the exact number of other rows linked to each row, including
    exact duplicates. This requires comparing all pairs in a near-duplicate cluster, which finding
    the components alone does not.
    """
    with freeing_shuffles(docs.sparkSession), small_batches(docs.sparkSession):
        doc_digests, clusters = _group_texts(
            docs, shingle_size, min_percent, block_sets, count_links
        )
    return join_skewed_groups(
        doc_digests, clusters, ["digest"], "copies", "left"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("keeper.doc_id", "doc_id").alias("component_id"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
        *([F.zeroifnull("n_links").alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 5,
    min_percent: int = 80,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Keep exactly one full row per ``find_near_duplicates`` component, choosing the smallest id."""
    with freeing_shuffles(docs.sparkSession), small_batches(docs.sparkSession):
        doc_digests, clusters = _group_texts(
            docs, shingle_size, min_percent, block_sets
        )
    unpin(doc_digests)
    text = or_empty("text")
    non_blank_df = docs.filter(text.rlike(NOT_SPACE))
    hashed_df = non_blank_df.select(text_digest(text), F.struct("*")).toDF(
        "digest", "row"
    )
    digest_window = Window.partitionBy("digest").orderBy(F.asc_nulls_last("row.doc_id"))
    distinct_df = hashed_df.withColumn(
        "place", F.row_number().over(digest_window)
    ).filter("place = 1")
    deduplicated_df = distinct_df.join(
        clusters.filter("digest != keeper.digest"), "digest", "left_anti"
    )
    return deduplicated_df.select("row.*").union(docs.filter(~text.rlike(NOT_SPACE)))


def _group_texts(
    docs: DataFrame,
    shingle_size: int,
    min_percent: int,
    block_sets: int,
    count_links: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's digest and size, and the ``keeper`` of each duplicated or linked text."""
    if shingle_size < 1 or not 0 < min_percent <= 100:
        raise ValueError("a shingle needs a word, and min_percent must lie in (0, 100]")
    text = or_empty("text")
    shingles = shingle_set("text", shingle_size)
    hashed_df = docs.select(
        "doc_id", text_digest(text).alias("digest"), text.alias("text")
    )
    doc_digests = pin(
        hashed_df.select(
            "doc_id", "digest", F.size(shingles).cast("bigint").alias("size")
        )
    )
    texts = pin(
        doc_digests.filter("size > 0")
        .groupBy("digest", "size")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()),
        like=doc_digests,
    )

    candidates = _prune_candidates(texts, hashed_df, shingles, min_percent)
    distinct_df = hashed_df.select("digest", "text").dropDuplicates(["digest"])
    shingle_sets = pin(
        distinct_df.join(candidates, "digest").select(
            "node", shingles.alias("shingles")
        )
    )
    cells = _assign_cells(shingle_sets, min_percent)
    components = find_similar_components(cells, shingle_sets, min_percent, block_sets)
    clusters = _with_representatives(texts, components)
    if count_links:
        weighted_sets = shingle_sets.join(texts.select("node", "copies"), "node")
        link_counts = texts.join(
            count_linked_duplicates(cells, weighted_sets, min_percent, block_sets),
            "node",
        )
        clusters = _with_link_counts(clusters, link_counts)
    unpin(texts, candidates, shingle_sets, cells, components)
    return doc_digests, clusters


def _prune_candidates(
    texts: DataFrame, hashed_df: DataFrame, shingles: Column, min_percent: int
) -> DataFrame:
    """Drop texts that provably have too many unshared shingles to reach the threshold.

    Only half of the shingle hash range is checked, which halves the shuffle and is enough for most
    texts. The rest are passed on to the later steps, which use all their shingles.
    """
    text_hash = F.xxhash64("digest").alias("owner")
    unshared_counts = (
        hashed_df.select(text_hash, "text")
        .select("owner", F.explode(shingles).alias("shingle"))
        .filter("shingle >= 0")
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last"))
        .filter("owner = last")
        .groupBy("owner")
        .count()
    )
    max_overlap = F.col("size") - F.zeroifnull("count")
    return pin(
        texts.select("*", text_hash)
        .join(unshared_counts, "owner", "left")
        .filter(100 * max_overlap >= min_percent * F.col("size"))
        .select("digest", "node"),
        like=texts,
    )


def _assign_cells(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Assign sets to cells so that every similar pair shares at least one cell.

    Two similar sets land in the bucket keyed by their first shared shingle and the larger set's
    size band. Buckets with the same smallest node are merged into one cell, because near duplicates
    co-occur in many buckets.
    """
    prefixes = _build_prefixes(shingle_sets, min_percent)
    is_own_band = F.col("band") == size_band(F.col("size"))
    can_be_smaller_set = (100 + min_percent) * F.col("rest") >= 2 * min_percent * F.col(
        "size"
    )
    buckets = pin(
        prefixes.groupBy("shingle", "band")
        .agg(
            F.count("*").alias("members"),
            F.min("node").alias("leader"),
            (F.bool_or(is_own_band) & F.bool_or(can_be_smaller_set)).alias(
                "has_both_sides"
            ),
        )
        .filter("members > 1 AND has_both_sides"),
        like=prefixes,
    )
    bucket_members = join_skewed_groups(
        prefixes, buckets, ["shingle", "band"], "members"
    )
    cells = pin(bucket_members.select(*CELL_KEYS, "node").distinct(), like=prefixes)
    unpin(prefixes, buckets)
    return cells


def _build_prefixes(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Return each set's prefix shingles, once per size ``band`` that could hold a similar set.

    A prefix shingle is one that could be the first shared with a similar set. ``rest`` counts the
    set's shingles from that one onward, which is an upper bound on the overlap.
    """
    sized_sets = shingle_sets.select(
        "*", F.size("shingles").cast("bigint").alias("size")
    )
    postings = sized_sets.select("node", "size", F.explode("shingles").alias("shingle"))
    shared_shingles = pin(
        postings.groupBy("shingle").count().filter("count > 1"), like=shingle_sets
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    max_match_size = F.expr(f"100 * size div {min_percent}")
    bands = F.sequence(size_band(F.col("size")), size_band(max_match_size))
    prefixes = pin(
        join_skewed_groups(postings, shared_shingles, ["shingle"], "count")
        .withColumn("rest", F.row_number().over(frequency_window).cast("bigint"))
        .filter(100 * F.col("rest") >= min_percent * F.col("size"))
        .select("node", "size", "shingle", "rest", F.explode(bands).alias("band")),
        like=shingle_sets,
    )
    unpin(shared_shingles)
    return prefixes


def _with_representatives(texts: DataFrame, components: DataFrame) -> DataFrame:
    """Return each duplicated or linked text with its component's representative row and size."""
    clustered_texts = pin(
        texts.join(components, "node", "left")
        .filter("component IS NOT NULL OR copies > 1")
        .select(
            "digest",
            "doc_id",
            "copies",
            F.coalesce("component", "node").alias("component"),
        ),
        like=texts,
    )
    representative = F.min(
        F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "digest")
    )
    aggregates = representative.alias("keeper"), F.sum("copies").alias("component_size")
    component_stats = clustered_texts.groupBy("component").agg(
        *aggregates, F.count("*").alias("texts")
    )
    representatives = pin(component_stats, like=texts)
    joined_df = join_skewed_groups(
        clustered_texts, representatives, ["component"], "texts"
    )
    clusters = pin(
        joined_df.select("digest", "copies", "keeper", "component_size"), like=texts
    )
    unpin(clustered_texts, representatives)
    return clusters


def _with_link_counts(clusters: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Add ``n_links``, the number of other rows with the same or a similar text."""
    joined_df = clusters.join(link_counts.select("digest", "linked"), "digest", "left")
    result_df = pin(
        joined_df.withColumn("n_links", F.col("copies") - 1 + F.zeroifnull("linked"))
    )
    unpin(clusters)
    return result_df
