"""Tests comparing approximate and sampled results with exact results."""

import math

import pytest

from coldtally.plans.backlog.breakdowns import approx_distinct_summaries, audit_sample
from coldtally.plans.reconciliation.screen import registered_pair_screen
from coldtally.sources.tables import Tables
from tests.support.results import run_reference_sql, sorted_rows


@pytest.fixture(scope="module")
def large(data_dir):
    """Return the path to tables with enough distinct keys to put sketches in estimation mode."""
    return str(data_dir / "sf0.1")


@pytest.fixture(params=["messy", "large"])
def source(request):
    return request.getfixturevalue(request.param)


def assert_close(
    estimates: list[tuple], exact_counts: list[tuple], num_keys: int
) -> None:
    """Assert that the first ``num_keys`` columns match exactly and the rest are within 5%."""
    assert [row[:num_keys] for row in estimates] == [
        row[:num_keys] for row in exact_counts
    ]
    for estimate, exact in zip(estimates, exact_counts, strict=True):
        assert estimate[num_keys:] == pytest.approx(exact[num_keys:], rel=0.05)


@pytest.mark.parametrize(
    "job", [approx_distinct_summaries, audit_sample, registered_pair_screen]
)
def test_results_are_invariant_to_duplicates_and_row_order(spark, large, job):
    tables = Tables(spark, large)
    stage_df = tables["shipment_stage"]
    duplicated = tables.replace(
        shipment_stage=stage_df.union(stage_df).repartition(5, "collected_at")
    )
    expected, actual = (
        sorted_rows(job(spark, source).drop("stage_rows"))
        for source in (tables, duplicated)
    )
    assert expected == actual
