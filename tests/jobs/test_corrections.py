"""Tests for misfiling detection on data skewed by a placeholder serial shared by many orders."""

import random

import pytest

from coldtally.plans.corrections import mixups
from coldtally.plans.corrections.misfiling import misfiled_loggers
from coldtally.plans.fleet.trips import logger_double_booking
from coldtally.storage.scratch import pin
from tests.support.results import assert_matches_sql, sorted_rows
from tests.support.tables import registry, shipment, write_tables


@pytest.mark.parametrize("crowd", [0, 3])
def test_hot_key_aggregation_matches_full_link_enumeration(
    spark, tmp_path, monkeypatch, crowd
):
    rng = random.Random(5)

    def make_entry() -> tuple[str, str, str]:
        logger = rng.choice(
            ["sem logger", "sem logger", "nan", f"S{rng.randrange(60)}"]
        )
        return (
            f"P{rng.randrange(250)}",
            logger,
            f"05-{rng.choice([1, 2, 8, 9, 16, 30]):02d}",
        )

    entries = [make_entry() for _ in range(500)]
    stage = [
        shipment(order, logger, delivered=day) for order, logger, day in entries[:200]
    ]
    source = write_tables(tmp_path, shipment_stage=stage, **registry(*entries[200:]))
    monkeypatch.setattr(mixups, "CROWD", crowd)
    assert_matches_sql(mixups.mixup_groups, spark, source)


def test_materialized_rows_scale_linearly_with_two_hot_keys_per_order(
    spark, tmp_path, monkeypatch
):
    def count_materialized_rows(size: int) -> int:
        def make_entries(prefix: str) -> list[tuple]:
            return [
                (f"{prefix}{n}", s)
                for n in range(size)
                for s in ("sem logger", f"S{n // 9}")
            ]

        stage = [shipment(*pair) for pair in make_entries("P")]
        registered = make_entries("Q")
        tables = registry(*((*pair, "05-04") for pair in registered))
        source = write_tables(tmp_path / str(size), shipment_stage=stage, **tables)
        row_counts = []

        def pin_and_count(df):
            row_counts.append((materialized_df := pin(df)).count())
            return materialized_df

        monkeypatch.setattr(mixups, "pin", pin_and_count)
        assert set(sorted_rows(mixups.mixup_groups(spark, source), "neighbours")) == {
            (size,)
        }
        return sum(row_counts)

    assert count_materialized_rows(1_800) < 2.1 * count_materialized_rows(900)


def test_hot_key_does_not_cause_join_explosion(spark, tmp_path):
    size = 20_000
    stage = [shipment(f"P{n}", "sem logger") for n in range(size)]
    registry_tables = registry(*((f"Q{n}", "sem logger", "05-04") for n in range(size)))
    source = write_tables(tmp_path, shipment_stage=stage, **registry_tables)
    groups_df = mixups.mixup_groups(spark, source)
    assert set(sorted_rows(groups_df, "group_key", "group_size", "neighbours")) == {
        ("P0", 2 * size, size)
    }
    assert set(
        sorted_rows(misfiled_loggers(spark, source), "filed_under", "matches")
    ) == {("Q0", size)}
    assert set(sorted_rows(logger_double_booking(spark, source), "overlap_count")) == {
        (size - 1,)
    }
