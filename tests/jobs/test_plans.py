"""Tests for scans and shuffles in job plans when no table is small enough to broadcast."""

import re

import pytest

from coldtally.jobs import JOBS
from coldtally.operators.registry import Registry
from coldtally.sources.tables import Tables
from tests.support.results import physical_plan, sorted_rows


@pytest.mark.parametrize("name", ["pending_by_state", "stage_filter", "sla_measure"])
def test_unskewed_join_shuffles_each_side_once_by_pair_key(scattered, sample, name):
    plan = physical_plan(JOBS[name](scattered, sample))
    assert (
        len(re.findall(r"Exchange hashpartitioning\(.*order_key.*logger_key", plan))
        == 2
    )


def test_small_item_batch_does_not_shuffle_registry(spark, sample):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    registry = Registry(Tables(session, sample))
    batch_df = registry.items.orderBy("item_id").limit(20)
    with registry.resolving(batch_df, "left") as resolved_df:
        assert (
            len(re.findall("BroadcastHashJoin.*LeftSemi", physical_plan(resolved_df)))
            == 2
        )
        assert sorted_rows(resolved_df) == sorted_rows(
            registry.resolved(batch_df, "left")
        )


@pytest.mark.parametrize(
    "name", ["dimension_summaries", "filter_totals", "sla_rate_by_month"]
)
def test_codegen_methods_stay_within_jit_size_limit(spark, sample, name, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    JOBS[name](session, sample).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) <= 8_000
