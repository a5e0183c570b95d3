"""Helpers for capturing the physical plans a job executes, including plans for table writes."""

import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

_LABEL = "tests.plans.label"

# Operations that do not scale, mapped to regexes that detect them in a physical plan.
_ANTIPATTERNS = {
    "cross join": "CartesianProduct|NestedLoopJoin",
    "row-wise Python": "BatchEvalPython",
    "one group in Python": r"FlatMapGroupsIn\w+ (\[\]|(?!\[))",
    "window over all rows": r"windowspecdefinition\([^,]+ (ASC|DESC)",
}


def find_antipatterns(plans: list[str]) -> list[str]:
    """Return the names of the scalability antipatterns found in the given plans."""
    return [
        name
        for name, regex in _ANTIPATTERNS.items()
        if re.search(regex, "\n".join(plans))
    ]


@contextmanager
def labelled(spark: SparkSession, label: str | None) -> Iterator[None]:
    """Label the Spark jobs run by this thread and by any threads or streams it starts."""
    spark.sparkContext.setLocalProperty(_LABEL, label)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(_LABEL, None)


@contextmanager
def recording_plans(spark: SparkSession) -> Iterator[dict[str, list[str]]]:
    """Record the physical plan of each DataFrame that is written or collected, grouped by label."""
    plans = defaultdict(list)
    df_class = type(spark.range(0))

    def with_plan_capture(action):
        def wrapper(df, *args, **kwargs):
            if label := spark.sparkContext.getLocalProperty(_LABEL):
                plans[label].append(df._jdf.queryExecution().executedPlan().toString())
            return action(df, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("collect", "count", "isEmpty", "toArrow", "toPandas"):
            patch.setattr(df_class, name, with_plan_capture(getattr(df_class, name)))
        patch.setattr(
            df_class, "write", property(with_plan_capture(df_class.write.fget))
        )
        yield plans


def capture_plans(spark: SparkSession, job) -> list[str]:
    """Run ``job()`` and return the physical plans it executes."""
    with recording_plans(spark) as plans, labelled(spark, "job"):
        job()
    return plans["job"]
