"""Test prefix token counts against encoding each prefix with the tokenizers library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coldtally.llm import queries
from coldtally.llm.token_counts import (
    chunk_counter,
    longest_prefix_within,
    build_prefix_counts,
    token_count,
    tokens_in_prefix,
    truncate_to_tokens,
    with_prefix_tokens,
)
from coldtally.llm.token_files import chunk_encoder
from coldtally.llm.tokenizer import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_clashing_columns,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support.results import physical_plan, sorted_rows

FRAGMENTS = [
    *(
        "a",
        "e",
        "the",
        "ing",
        "A",
        "é",
        "à",
        "ß",
        "中",
        "😀",
        "1",
        "2024",
        ".",
        "!",
        "====",
        "\x00",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\xa0",
        "\u2003",
        "\u3000",
        "\x85",
        "\x1c",
        "\u180e",
    ),
    *(
        "'",
        "'s",
        "'re",
        "'ll",
        "'v",
        "r",
        "l",
        "<|endoftext|>",
        "<|",
        "endoftext",
        "|>",
    ),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(
    max_size=12
)


@pytest.fixture(scope="module")
def mappers(tokenizer):
    return chunk_counter(tokenizer), chunk_encoder(tokenizer)


@settings(max_examples=600, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_prefix_counts_match_reference_tokenizer(mappers, encode, texts):
    expected = [
        [len(encode(text[: n + 1])) for n in range(len(text))] for text in texts
    ]
    [batch] = mappers[0](pa.array(texts))
    assert build_prefix_counts(*batch).to_pylist() == expected


@settings(max_examples=600, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_chunked_encoding_matches_full_text_encoding(mappers, encode, texts):
    [(_, chunks, _)] = mappers[1](pa.array(texts))
    assert chunks.flatten().to_pylist() == [
        token for text in texts for token in encode(text)
    ]


def test_letters_bypassing_split_pattern_match_reference_tokenizer(mappers, encode):
    texts = [f" a{chr(code_point)}b" for code_point in range(0x600)]
    [(_, chunks, _)] = mappers[1](pa.array(texts))
    assert chunks.flatten().to_pylist() == [
        token for text in texts for token in encode(text)
    ]


def test_counts_tokens_in_edge_case_long_and_duplicate_rows(
    spark, tokenizer_path, encode
):
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 40_000,
        " " * 20_000 + "x",
        "so many words, " * 200_000,
    ]
    rows = [*enumerate(texts), (3, "a"), (None, "no id")]
    counts_df = with_prefix_tokens(
        with_clashing_columns(documents(spark, rows)), tokenizer_path
    )
    actual = counts_df.select("doc_id", token_count()).collect()
    expected = [(doc_id, len(encode(text))) for doc_id, text in rows]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)
    assert keeps_clashing_columns(counts_df.drop("prefix_tokens"), "prefix_tokens")


def test_budget_queries_on_stored_counts_avoid_python_udfs(
    spark, tokenizer_path, encode, folder
):
    text = "We're studying internationalization <|endoftext|> again"
    stored_df = folder.store(
        with_prefix_tokens(documents(spark, [(1, text)]), tokenizer_path)
    )
    counts = [len(encode(text[:length])) for length in range(len(text) + 1)]
    assert counts != sorted(
        counts
    ), "the example must have a prefix that shrinks as it grows"

    budget = F.col("budget")
    budgets_df = stored_df.withColumn("budget", F.explode(F.lit(list(range(12)))))
    result_df = budgets_df.select(
        budget,
        longest_prefix_within(budget),
        truncate_to_tokens(budget),
        tokens_in_prefix(6 * budget),
    )
    for limit, length, truncated, num_tokens in result_df.collect():
        assert length == max(n for n, count in enumerate(counts) if count <= limit)
        assert truncated == text[:length]
        assert num_tokens == len(encode(text[: 6 * limit]))
    assert "Python" not in physical_plan(result_df)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        with_prefix_tokens(
            documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
        )


def test_report_matches_reference_tokenizer(spark, sample, encode):
    rows = read_stored_rows(sample, "documents", "doc_id", "text")
    counts = ((i, text, len(encode(text))) for i, text in rows)
    expected = {
        (i, len(text.encode()), count, count > 1024) for i, text, count in counts
    }
    report = queries.token_counts(spark, sample)
    assert (
        set(sorted_rows(report, "doc_id", "n_bytes", "n_tokens", "over_limit"))
        == expected
    )
    assert "Exchange" not in physical_plan(report)
