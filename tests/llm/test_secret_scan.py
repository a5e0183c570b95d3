"""Test the secret scan against a Python reference using regexes and brute-force window entropy."""

import hashlib
import random
import re
from collections import Counter
from math import log2
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pytest
from pyspark.sql import functions as F

from coldtally.llm import queries
from coldtally.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    redact_secrets,
    scan_secrets,
    window_entropies,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_clashing_columns,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support.results import evaluate, physical_plan, sorted_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = ["assign", "access", "hex", "entropy_hex", "entropy_base64"]
KINDS += ["entropy_base32", "entropy_base36"]
BASE64 = CHARACTER_CLASSES[1].characters

# All keys and passwords in this file are synthetic test data.
RANDOM_KEY = "q7Zx2LmP9vKd4RtY8wBn3HcJ6sGf"


def entropy(window):
    return -sum(
        n / len(window) * log2(n / len(window)) for n in Counter(window).values()
    )


def expected_spans(text):
    text = text or ""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    for kind, characters, window_size, min_bits in CHARACTER_CLASSES:
        covered = set()
        for run in re.finditer(f"[{re.escape(characters)}]{{{window_size},}}", text):
            if not any(re.search(pattern, run[0]) for pattern in ALLOW_LIST):
                for start in range(run.start(), run.end() - window_size + 1):
                    if entropy(text[start : start + window_size]) >= min_bits - 1e-9:
                        covered.update(range(start, start + window_size))
        starts, ends = (
            sorted(n for n in covered if n + step not in covered) for step in (-1, 1)
        )
        spans += [(kind, first, last + 1) for first, last in zip(starts, ends)]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def test_incremental_entropy_matches_brute_force(spark):
    rng = random.Random(6)
    lengths = (8, 9, 71, 72, 500)
    strings = [
        "".join(rng.choices(BASE64[: rng.randrange(1, 67)], k=n)) for n in lengths
    ]
    actual = evaluate(spark, window_entropies(F.col("value"), BASE64, 8), strings)
    for string, entropies in zip(strings, actual, strict=True):
        expected = [
            entropy(string[start : start + 8]) for start in range(len(string) - 7)
        ]
        assert entropies == pytest.approx(expected, abs=1e-9)


def test_spans_match_reference_scan(spark):
    rng = random.Random(7)

    def make_fragment():
        alphabet = rng.choice(["0123456789abcdef", "ABCDEFGHJKLMNP2345", BASE64, "a"])
        literals = [
            "token",
            "PassWord",
            "api_key",
            "APIKEY",
            "ſecret",
            "AKIA",
            "=",
            ": ",
            '"',
            "'",
        ]
        noise = "".join(rng.choices(alphabet, k=rng.choice([5, 6, 15, 16, 23, 24, 60])))
        return rng.choice(
            [noise, rng.choice(literals), rng.choice(literals), rng.choice(" 😀é\n=")]
        )

    texts = [
        "".join(make_fragment() for _ in range(rng.randrange(25))) for _ in range(400)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefgh",
        "😀 secret = 'hunter22' " * 3000,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, RANDOM_KEY)]
    scanned = scan_secrets(with_clashing_columns(documents(spark, rows)))
    actual = scanned.select("text", "secrets").collect()
    assert len(actual) == len(rows) and keeps_clashing_columns(scanned, "secrets")
    assert {span.kind for row in actual for span in row.secrets} == set(KINDS)
    for text, secrets in actual:
        assert [tuple(span) for span in secrets] == expected_spans(text)


@pytest.mark.parametrize(
    "alphabet",
    [ascii_letters + digits, ascii_lowercase + digits, ascii_uppercase + "234567"],
    ids=["alphanumeric", "lower case and digits", "base32"],
)
def test_detects_random_keys_with_high_recall(spark, alphabet):
    rng = random.Random(9)
    # Randomly generated test keys, not real credentials.
    keys = ["".join(rng.choices(alphabet, k=length)) for length in (24, 32) * 500]
    scanned = scan_secrets(documents(spark, enumerate(keys)))
    assert sum(bool(row.secrets) for row in scanned.collect()) >= 0.99 * len(keys)


def test_allow_list_suppresses_only_entropy_findings(spark):
    allow_listed = [
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
        "quickBrownFoxJumpsOverLazyDwarves",
    ]
    texts = [RANDOM_KEY, f"token={RANDOM_KEY}EXAMPLE", *allow_listed]
    docs = documents(spark, enumerate(texts))

    def detect_kinds(**options):
        scanned = scan_secrets(docs, **options).orderBy("doc_id")
        return [[span.kind for span in row.secrets] for row in scanned.collect()]

    assert detect_kinds() == [["entropy_base64"], ["assign"], [], [], []]
    assert all("entropy_base64" in kinds for kinds in detect_kinds(allow_list=[]))


def test_redaction_merges_overlapping_spans(spark):
    texts = [f"é token = '{'c0ffee12' * 4}' and {RANDOM_KEY}.", "nothing here", None]
    redacted = scan_secrets(documents(spark, enumerate(texts))).select(
        "doc_id", redact_secrets("#")
    )
    assert sorted_rows(redacted) == [(0, "é #' and #."), (1, "nothing here"), (2, None)]


def test_report_matches_reference_scan_without_python_udfs_or_shuffles(spark, sample):
    def format_spans(spans):
        return ",".join(":".join(map(str, span)) for span in spans)

    expected = set()
    for doc_id, text in read_stored_rows(sample, "documents", "doc_id", "text"):
        spans = expected_spans(text)
        counts = (sum(span[0] == kind for span in spans) for kind in KINDS[:3])
        regex_spans = format_spans(span for span in spans if span[0] in KINDS[:3])
        expected.add(
            (
                doc_id,
                *counts,
                hashlib.sha256(regex_spans.encode()).hexdigest(),
                format_spans(spans),
            )
        )
    report = queries.secret_scan(spark, sample)
    assert set(sorted_rows(report)) == expected
    assert not re.search("Python|Arrow|Exchange", physical_plan(report))
