"""Queries that run each operator on a full corpus table, returning one row per input row.

A corpus folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url) as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtally.functions.text import or_empty
from coldtally.llm.decontamination import find_overlaps
from coldtally.llm.exact_dedup import mark_duplicates
from coldtally.llm.jaccard_join import find_near_duplicates
from coldtally.llm.line_dedup import dedup_lines
from coldtally.llm.mixing import plan_mix
from coldtally.llm.quality import QualityClassifier
from coldtally.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from coldtally.llm.token_counts import (
    longest_prefix_within,
    token_count,
    with_prefix_tokens,
)
from coldtally.llm.token_files import read_checksums, write_tokens
from coldtally.llm.tokenizer import resolve_tokenizer_path
from coldtally.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListedRule,
    classify_urls,
    match_longest_rule,
    mine_rules,
)
from coldtally.storage.scratch import output_folder

TOKENIZER_FILENAME = "byte_bpe_50k.json"

URL_RULES = (
    ListedRule(ALLOW, "com", "/"),
    ListedRule(BLOCK, "example.com", "/en/"),
    ListedRule(ALLOW, "www.example.com", "/en/"),
    ListedRule(BLOCK, "net", "/es/"),
    ListedRule(BLOCK, "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def token_counts(
    spark: SparkSession, folder: str, *, limit: int = 1024, tokenizer: str | None = None
) -> DataFrame:
    """Count each document's tokens and the code points that fit within ``limit`` tokens."""
    docs = read_corpus_table(spark, folder, "documents")
    return with_prefix_tokens(
        docs, tokenizer or resolve_tokenizer_path(TOKENIZER_FILENAME)
    ).select(
        "doc_id",
        F.octet_length(or_empty("text")).cast("bigint").alias("n_bytes"),
        token_count().alias("n_tokens"),
        (token_count() > limit).alias("over_limit"),
        longest_prefix_within(limit).alias("chars_within_limit"),
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Drop long lines that appear in five or more documents and hash the remaining text."""
    cleaned = dedup_lines(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Count and hash each document's pattern-matched secret spans, and list all detected spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    kinds = [rule.kind for rule in SECRET_PATTERNS]
    return scan_secrets(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return mark_duplicates(read_corpus_table(spark, folder, "documents"))


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Classify page URLs with ``URL_RULES``, falling back to rules mined from their verdicts."""
    pages = read_corpus_table(spark, folder, "pages").select("page_id", "url")
    labelled = pages.select(
        "url", match_longest_rule(F.col("url"), URL_RULES).verdict.alias("verdict")
    )
    return classify_urls(pages, URL_RULES, mine_rules(labelled)).drop("url")


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words covered by benchmark 10-grams and the items matched in each document."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    spans = F.transform("spans", lambda span: F.concat_ws(":", span.start, span.end))
    return find_overlaps(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.array_join(spans, ",").alias("removal_spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with classifiers co-trained on the labels and the corpus."""
    docs = read_corpus_table(spark, folder, "documents")
    scored = QualityClassifier.train(
        docs, read_corpus_table(spark, folder, "labels")
    ).score(docs)
    score_columns = ["quality_score", "content_score", "page_score", "toxic_score"]
    return scored.select("doc_id", "kept", *score_columns)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix sources with round-robin weights 1, 2, 3 and count the words sampled per document."""
    return plan_mix(read_corpus_table(spark, folder, "documents")).taken()


def token_export(
    spark: SparkSession,
    folder: str,
    *,
    tokenizer: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write all token IDs to ``<output>/tokens`` and read back a summary of each document."""
    return export_and_check(
        read_corpus_table(spark, folder, "documents"), tokenizer, output
    )


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Transitively cluster documents whose five-word shingles have Jaccard similarity >= 0.8.

    ``n_links`` is the number of other documents that a document matches directly.
    """
    return find_near_duplicates(
        read_corpus_table(spark, folder, "documents"), count_links=True
    )


def export_and_check(
    docs: DataFrame, tokenizer: str | None = None, output: str | None = None
) -> DataFrame:
    """Write token files and return each document's ``start``, ``n_tokens`` and ``ids_crc32``."""
    tokens_dir = output_folder(docs.sparkSession, output) / "tokens"
    write_tokens(
        docs, tokenizer or resolve_tokenizer_path(TOKENIZER_FILENAME), tokens_dir
    )
    return read_checksums(docs.sparkSession, tokens_dir)
