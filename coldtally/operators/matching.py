"""Greedy one-to-one matching of candidates, in groups of any size."""

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtally.operators.joins import lookup_join, union_all
from coldtally.operators.tasks import repartition_and_sort, map_rows
from coldtally.storage.commits import serialize_schema
from coldtally.storage.scratch import pin, unpin

#: Approximate maximum number of candidates scanned by one task.
MAX_SCAN_LENGTH = 500_000


def greedy_matching(
    candidates: DataFrame,
    group: str,
    left: str,
    right: str,
    cost: str,
    max_scan_length: int = MAX_SCAN_LENGTH,
) -> DataFrame:
    """Accept each group's candidates in (cost, left, right) order if both endpoints are unmatched.

    Candidates with no conflict at either endpoint are accepted immediately. The rest are
    range-partitioned in that order and scanned in parallel. Each scan resolves the candidates that
    do not depend on an earlier partition and defers the others to the next iteration. A group's
    first partition is always fully resolved, so a group needs at most one iteration per partition,
    even if every decision depends on the previous one.
    """
    with_counts = input_df = pin(candidates.select(group, left, right, cost))
    columns = input_df.columns
    order_by = [cost, left, right]
    for endpoint in (left, right):
        degrees = input_df.groupBy(group, endpoint).agg(
            F.count("*").alias(f"_{endpoint}_claims")
        )
        with_counts = lookup_join(with_counts, degrees, [group, endpoint])
    has_conflict = F.greatest(f"_{left}_claims", f"_{right}_claims") > 1
    with_counts = pin(with_counts.select(*columns, has_conflict.alias("_contested")))
    remaining = with_counts.filter("_contested").select(columns)
    matches = [with_counts.filter("!_contested")]
    unpin(input_df)

    def scan_partitions(df: DataFrame) -> DataFrame:
        sorted_df = repartition_and_sort(df, ["_slice", group], order_by)
        scan_input = sorted_df.select(
            "_slice", *columns, f"_{left}_from", f"_{right}_from"
        )
        return map_rows(
            scan_input,
            _scan_candidates,
            f"{serialize_schema(df.select(columns))}, accepted boolean",
        )

    while (num_partitions := math.ceil(remaining.count() / max_scan_length)) > 1:
        repartitioned = remaining.repartitionByRange(num_partitions, group, *order_by)
        df = with_partition_id = pin(
            repartitioned.withColumn("_slice", F.spark_partition_id())
        )
        for endpoint in (left, right):
            first_partitions = with_partition_id.groupBy(group, endpoint).agg(
                F.min("_slice").alias(f"_{endpoint}_from")
            )
            df = lookup_join(df, first_partitions, [group, endpoint])
        scanned = pin(scan_partitions(df))
        matches.append(scanned.filter("accepted"))
        deferred = scanned.filter("NOT accepted").select(columns)
        for endpoint in (left, right):
            deferred = lookup_join(
                deferred, matches[-1], [group, endpoint], "left_anti"
            )
        previous, remaining = remaining, pin(deferred)
        unpin(previous, with_partition_id)

    single_partition_cols = dict.fromkeys(
        ["_slice", f"_{left}_from", f"_{right}_from"], F.lit(0)
    )
    return union_all(
        [*matches, scan_partitions(remaining.withColumns(single_partition_cols))]
    ).select(columns)


def _scan_candidates(steps: Iterator[tuple]) -> Iterator[tuple]:
    """Yield accepted and deferred candidates, dropping rejected ones."""
    for (partition_id, group), candidates in groupby(steps, itemgetter(0, 1)):
        matched, deferred = set(), set()
        for (
            _,
            _,
            left,
            right,
            cost,
            left_first_partition,
            right_first_partition,
        ) in candidates:
            endpoints = (0, left), (1, right)
            if matched.isdisjoint(endpoints):
                is_accepted = (
                    left_first_partition == right_first_partition == partition_id
                    and deferred.isdisjoint(endpoints)
                )
                (matched if is_accepted else deferred).update(endpoints)
                yield group, left, right, cost, is_accepted
