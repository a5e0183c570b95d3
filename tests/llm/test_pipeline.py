"""Test the pipeline stages end to end, and every report on empty tables."""

import random
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from coldtally.llm import queries
from coldtally.llm.token_files import read_tokens
from coldtally.storage.scratch import pin
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    keeps_clashing_columns,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support.results import sorted_rows

REPORTS = [
    queries.token_counts,
    queries.line_dedup,
    queries.secret_scan,
    queries.exact_dedup,
    queries.url_filter,
    queries.decontamination,
    queries.quality_scores,
    queries.source_mix,
    queries.token_export,
    queries.jaccard_groups,
]
CLEAN, COPY, NEAR_COPY, LEAK, JUNK = range(5000, 5005)


def write_corpus(output_dir, sample, transform):
    for name in ("documents", "labels", "benchmark", "pages"):
        table = transform(name, pq.read_table(f"{sample}/{name}.parquet"))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def planted(sample):
    """Generate documents from high-quality text, injecting one defect per filtering stage."""
    labels = read_stored_rows(sample, "labels", "doc_id", "quality", "toxic")
    rng = random.Random(14)
    words = [
        word
        for doc_id, text, lang in read_stored_rows(
            sample, "documents", "doc_id", "text", "lang"
        )
        if (doc_id, 1, 0) in labels and lang == "en"
        for word in text.split()
    ]
    clean_text, other_text = (" ".join(rng.choices(words, k=300)) for _ in range(2))
    passage = read_stored_rows(sample, "benchmark", "text")[0][0]
    texts = [
        clean_text,
        clean_text,
        f"{clean_text} and some more",
        f"{other_text} {passage}",
        "BUY!! NOW!! " * 80,
    ]
    return dict(zip(range(CLEAN, JUNK + 1), texts))


@pytest.fixture(scope="module")
def corpus(tmp_path_factory, sample, planted):
    extra_docs = [
        {"doc_id": n, "text": planted[n], "lang": "en", "source": "new"}
        for n in planted
    ]
    extra_docs += [
        {"doc_id": n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS, 6000)
    ]
    extra_docs += [extra_docs[0], {}]

    def append_documents(name, table):
        extra_table = pa.Table.from_pylist(
            extra_docs if name == "documents" else [], table.schema
        )
        return pa.concat_tables([table, extra_table])

    return write_corpus(tmp_path_factory.mktemp("corpus"), sample, append_documents)


@pytest.fixture(scope="module")
def results(spark, corpus):
    stage_dfs = [
        with_clashing_columns(queries.read_corpus_table(spark, corpus, "documents"))
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(pin(stage(spark, stage_dfs[-1], corpus)))
    return stage_dfs


def test_intermediate_stages_preserve_document_schema(results):
    for df in results[1:-1]:
        assert df.dtypes == results[0].dtypes and keeps_clashing_columns(df)
    assert results[4].filter("n_chars != length(text)").isEmpty()


def test_filters_remove_injected_defects_and_preserve_clean_document(results, planted):
    filtered, deduped, decontaminated = (
        dict(sorted_rows(df, "doc_id", "text")) for df in results[1:4]
    )
    assert planted.keys() - filtered.keys() == {JUNK}
    assert (
        planted.keys() & deduped.keys()
        == planted.keys() & decontaminated.keys()
        == {CLEAN, LEAK}
    )
    assert decontaminated[CLEAN] == planted[CLEAN]
    assert decontaminated[LEAK].rstrip(" \n.") == " ".join(
        planted[LEAK].split()[:300]
    ).rstrip(".")


def test_run_writes_tokens_for_mixed_documents(
    spark, corpus, results, encode, tmp_path
):
    report_df = corpus_pipeline.run(spark, corpus, output=str(tmp_path))
    assert sorted_rows(report_df) == sorted_rows(results[-1])
    token_rows = read_tokens(spark, tmp_path / "tokens").orderBy("start").collect()
    expected = [
        (str(i), [*encode(text), 0])
        for i, text in sorted_rows(results[4], "doc_id", "text")
    ]
    assert sorted((str(row.doc_id), row.ids) for row in token_rows) == sorted(expected)
    assert [row.start for row in token_rows] == [
        0,
        *accumulate(len(row.ids) for row in token_rows),
    ][:-1]


def test_empty_tables_produce_empty_reports(spark, sample, tmp_path):
    empty_corpus = write_corpus(tmp_path, sample, lambda _, table: table.slice(0, 0))
    with ThreadPoolExecutor(4) as pool:
        actual = pool.map(
            lambda job: job(spark, empty_corpus).collect(),
            [corpus_pipeline.run, *REPORTS],
        )
    assert list(actual) == [[]] * 11
