"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the previous stage's output and the folder containing the corpus tables.
All stages except the last return documents with the same columns as their input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtally.llm.decontamination import remove_overlaps
from coldtally.llm.jaccard_join import drop_near_duplicates
from coldtally.llm.mixing import plan_mix
from coldtally.llm.quality import QualityClassifier
from coldtally.llm.queries import read_corpus_table, export_and_check
from coldtally.storage.scratch import freeing_shuffles, pin, unpin


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the co-trained classifiers flag as junk or abuse. No-op without labels."""
    return QualityClassifier.train(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).filter(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster, and all documents without words."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that overlap the benchmark, and drop documents with no other content."""
    return _recompute_n_chars(
        remove_overlaps(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document that contains words up to three times to match the source weights."""
    return _recompute_n_chars(plan_mix(docs).apply(docs))


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token files, then read them back and return each row's position and checksum."""
    return export_and_check(docs, output=output)


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on ``documents`` in order, materializing each stage's output.

    Token files are written to ``<output>/tokens``, or to scratch space by default.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    with freeing_shuffles(spark):
        for _, stage in STAGES:
            options = {"output": output} if stage is write_token_ids else {}
            previous_docs, docs = docs, pin(stage(spark, docs, sf_dir, **options))
            unpin(previous_docs)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if present, after the text has been modified."""
    lengths = {"n_chars": F.coalesce(F.length("text"), "n_chars")}
    return docs.withColumns(lengths) if "n_chars" in docs.columns else docs
