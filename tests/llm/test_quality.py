"""Test the accuracy of the co-trained classifiers on held-out labels."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from coldtally.llm.co_training import TrainingConfig
from coldtally.llm.logistic import Indicators, Logistic, sigmoid
from coldtally.llm.quality import QualityClassifier
from coldtally.llm.queries import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_clashing_columns,
    random_text,
    with_clashing_columns,
)
from tests.support.results import physical_plan

PAGES_SCHEMA = "doc_id bigint, text string, lang string, source string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_fit_and_calibration_recover_true_coefficients():
    rng = np.random.default_rng(12)
    features = rng.normal(size=(20_000, 2))
    labels = (rng.random(20_000) < sigmoid(features @ [2, -1] + 0.5)).astype(int)
    fitted = Logistic.fit(features, labels, penalty=0.1)
    calibrated = Logistic(np.array([8.0, -4.0]), -3).calibrated(features, labels)
    for model in (fitted, calibrated):
        assert [*model.weights, model.bias] == pytest.approx([2, -1, 0.5], abs=0.1)


def test_sparse_fit_matches_dense_fit():
    rng = np.random.default_rng(14)
    dense = (rng.random((3000, 200)) < 0.05).astype(np.uint8)
    labels = (rng.random(3000) < sigmoid(dense @ rng.normal(size=200))).astype(int)
    sparse = Indicators(*np.nonzero(dense), dense.shape)
    is_train = rng.random(3000) < 0.8
    actual, expected = (
        Logistic.fit(x[is_train], labels[is_train], 0.3)(x) for x in (sparse, dense)
    )
    assert actual == pytest.approx(expected, abs=1e-3)


def test_every_predictive_word_gets_a_weight(spark):
    rng = random.Random(15)
    words = [[f"{stem}{n}" for n in range(400)] for stem in ("ad", "fact")]
    rows = [
        (n, " ".join(rng.sample(words[n % 2], 40)), "en", "web") for n in range(1000)
    ]
    labels = documents(spark, [(n, n % 2, 0) for n in range(1000)], LABELS_SCHEMA)
    docs = documents(spark, rows, PAGES_SCHEMA)
    classifier = QualityClassifier.train(docs, labels, TrainingConfig(exchanges=0))
    word_rows = [
        (n, word, "en", "web")
        for n, word in enumerate(["unseen", *words[0], *words[1]])
    ]
    scored = classifier.score(documents(spark, word_rows, PAGES_SCHEMA)).orderBy(
        "doc_id"
    )
    baseline, *scores = (row.content_score for row in scored.collect())
    assert max(scores[:400]) < baseline < min(scores[400:])


def test_predicts_held_out_labels(spark, data_dir):
    docs, labels = (
        read_corpus_table(spark, data_dir / "sf0.1", n) for n in ("documents", "labels")
    )
    is_held_out = F.pmod(F.hash("doc_id"), F.lit(3)) == 0
    classifier = QualityClassifier.train(docs, labels.where(~is_held_out))
    scored = (
        classifier.score(docs.join(labels.where(is_held_out), "doc_id"))
        .drop("text")
        .toPandas()
    )
    is_good = scored.quality == 1
    is_toxic = scored.toxic == 1

    assert min(classifier.quality.pseudo_labels.values()) > 1000
    for score_col in ("content_score", "page_score", "quality_score"):
        assert ((scored[score_col] >= 0.5) == is_good).mean() > 0.97
    assert ((scored.quality_score - scored.quality) ** 2).mean() < 0.015
    assert scored.kept[is_good & ~is_toxic].mean() > 0.98
    assert scored.kept[~is_good].mean() < 0.1 and scored.kept[is_toxic].mean() < 0.1


def test_co_training_learns_words_absent_from_labelled_documents(spark):
    rng, rows = random.Random(13), []
    for doc_id in range(900):
        is_good, is_labelled = doc_id % 2, doc_id < 300
        keyword = [["gadget", "theory"], ["casino", "method"]][is_labelled][is_good]
        rows.append(
            (
                doc_id,
                f"{random_text(rng, 12)} {keyword}",
                "en",
                ["ads", "journal"][is_good],
            )
        )
    docs = documents(spark, rows, PAGES_SCHEMA)
    labels = documents(spark, [(n, n % 2, 0) for n in range(300)], LABELS_SCHEMA)
    unseen_docs = documents(
        spark, [(0, "gadget", "en", "new"), (1, "theory", "en", "new")], PAGES_SCHEMA
    )

    def compute_score_gap(exchanges):
        classifier = QualityClassifier.train(
            docs, labels, TrainingConfig(exchanges=exchanges)
        )
        bad, good = classifier.score(unseen_docs).orderBy("doc_id").collect()
        return good.content_score - bad.content_score

    assert (
        abs(compute_score_gap(exchanges=0)) < 0.05
        and compute_score_gap(exchanges=1) > 0.8
    )


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(0, None, None), (None, 0, 1), (99, 0, 1), (1, 0, 1), (1, 1, 0), (2, 7, -1)],
        [(n, 1, 0) for n in range(8)] * 2,
    ],
    ids=["none", "unusable", "one class"],
)
def test_keeps_edge_case_documents_without_usable_low_quality_or_toxic_labels(
    scattered, labels
):
    rows = [
        (n, text, None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "long text " * 300_000])
    ]
    rows += [rows[3], (None, "no id", "en", "web")]
    docs = with_clashing_columns(documents(scattered, rows, PAGES_SCHEMA))
    labels_df = with_clashing_columns(documents(scattered, labels, LABELS_SCHEMA))
    classifier = QualityClassifier.train(docs, labels_df, TrainingConfig(exchanges=1))
    scored = classifier.score(docs)
    filtered = classifier.filter(docs)
    assert [row.kept for row in scored.collect()] == [True] * len(rows)
    assert filtered.count() == len(rows) and filtered.columns == docs.columns
    assert physical_plan(filtered).count("ArrowEvalPython") == 1
    assert keeps_clashing_columns(scored, "kept") and keeps_clashing_columns(filtered)
