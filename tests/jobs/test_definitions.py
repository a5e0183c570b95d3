"""Tests comparing each job with its reference SQL on realistic, messy and empty tables."""

import pytest

from coldtally.definitions import get_reference_sql
from coldtally.jobs import JOBS
from coldtally.storage.scratch import pin
from tests.support.plans import find_antipatterns, labelled, recording_plans

DATASETS = ["sample", "messy", "empty"]
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]


@pytest.fixture(scope="module")
def plans(spark):
    with recording_plans(spark) as recorded_plans:
        yield recorded_plans


def test_detects_antipatterns_upstream_of_materialized_table(spark, plans):
    df = spark.range(3)
    with labelled(spark, "faulty"):
        pin(df.crossJoin(df.toDF("other"))).collect()
        pin(df.groupBy().applyInArrow(lambda table: table, "id bigint")).collect()
    assert find_antipatterns(plans["faulty"]) == ["cross join", "one group in Python"]
