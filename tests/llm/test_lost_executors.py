"""Test operators that number or order rows when simulated executor loss drops shuffle output."""

import pytest

from coldtally.llm import queries
from tests.support.results import sorted_rows


@pytest.mark.parametrize(
    "query", [queries.exact_dedup, queries.source_mix, queries.token_export]
)
def test_task_recomputation_does_not_affect_results(
    request, spark, scattered, data_dir, query
):
    expected = sorted_rows(query(spark, data_dir / "sf0.001"))
    losses = request.getfixturevalue("losses")
    assert sorted_rows(query(scattered, data_dir / "sf0.001")) == expected
    assert losses
