"""Test line deduplication against a dict-based reference, plus run compaction and resumption."""

import random

import pytest

from coldtally.llm import queries
from coldtally.llm.definitions import get_reference_sql
from coldtally.llm.line_dedup import dedup_lines
from coldtally.llm.line_runs import LineFrequencyCounter
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_clashing_columns,
    lower_ascii,
    run_sql,
    with_clashing_columns,
)
from tests.support.results import assert_results_equal, sort_rows, sorted_rows


def expected_texts(rows):
    def normalize(line):
        return lower_ascii(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line.setdefault(normalize(line), set()).add(doc_id)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 40
            or len(doc_ids) < 5
            or doc_id == max(doc_ids - {None})
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("batches, fan_in", [(1, 3), (5, 2)])
def test_dedup_lines_matches_reference(scattered, batches, fan_in):
    rng = random.Random(5)
    pool = [f"Shared line number {n} of a made-up footer, É" for n in range(40)]
    pool += ["é" * 39, "😀" * 40, "", "short"]

    def sample_line():
        line = rng.choices(pool, [1 / (1 + n % 40) for n in range(len(pool))])[0]
        return rng.choice([line, line, line.upper(), line.lower(), f" \t{line}\r"])

    texts = [
        "\n".join(sample_line() for _ in range(rng.randrange(1, 7))) for _ in range(120)
    ]
    rows = [*enumerate([*EDGE_CASE_TEXTS, f"{pool[0]}\nown\n" * 20_000, *texts], -20)]
    rows += [
        rows[30],
        (rows[31][0], pool[1]),
        (None, pool[0]),
        (500, f"{pool[0]}\n{pool[0]}"),
    ]
    rows += [(600 + n % 4, "y" * 40) for n in range(8)]
    rows += [(n * 30 + 1000, "z" * 40) for n in range(5)]
    docs_df = with_clashing_columns(documents(scattered, rows))
    deduped_df = dedup_lines(docs_df, batches=batches, fan_in=fan_in)
    actual = sorted_rows(deduped_df, "doc_id", "text", "n_lines", "n_dropped")
    assert actual == sort_rows(expected_texts(rows))
    assert keeps_clashing_columns(deduped_df, "n_lines")


def test_counter_skips_already_frequent_lines_compacts_and_resumes(spark, folder):
    def make_batch(**doc_ids_by_line):
        rows = [
            (line.encode(), doc_id)
            for line, doc_ids in doc_ids_by_line.items()
            for doc_id in doc_ids
        ]
        return documents(spark, rows, "line binary, doc_id bigint")

    counter = LineFrequencyCounter(spark, folder, min_documents=3, fan_in=3)
    counter.add(make_batch(settled=[7, 8, 9], slow=[9, 9], once=[8]), "first")
    counter.add(make_batch(settled=[5, 6], slow=[5]), "second")
    assert sorted_rows(spark.read.parquet((folder / counter.levels[0][1]).path)) == [
        (b"slow", 1, 5)
    ]

    resumed = LineFrequencyCounter(spark, folder, min_documents=3, fan_in=3)
    resumed.add(make_batch(slow=[5]), "second")
    assert sorted_rows(resumed.frequent(), "line", "keeper") == [(b"settled", 9)]
    resumed.add(make_batch(settled=[20], slow=[1]), "third")
    assert [len(level) for level in resumed.levels] == [0, 1]
    assert sorted_rows(resumed.frequent(), "line", "keeper") == [
        (b"settled", 20),
        (b"slow", 9),
    ]
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]
    with pytest.raises(ValueError, match="counts up to 3"):
        LineFrequencyCounter(spark, folder, min_documents=5)


def test_report_matches_reference_sql(spark, sample):
    assert_results_equal(
        queries.line_dedup(spark, sample),
        run_sql(sample, get_reference_sql(queries.line_dedup)),
    )
