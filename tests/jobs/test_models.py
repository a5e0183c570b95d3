"""Tests for models on held-out data and on synthetic data with known ground truth."""

import random
from collections import Counter
from datetime import timedelta
from pathlib import Path
from statistics import mean, median

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from coldtally.models.equipment import equipment_model
from coldtally.models.late_registration import late_registration_model
from coldtally.models.linkage import learned_pair_linkage
from coldtally.models.transit_time import transit_time_model
from coldtally.models.volume import delivery_volume_forecast
from coldtally.sources.tables import Tables
from tests.support.results import run_reference_sql, sorted_rows
from tests.support.tables import parse_time, registry, shipment, write_tables


def read_metrics(output_dir) -> dict:
    [metrics] = pq.read_table(Path(output_dir, "quality")).to_pylist()
    return metrics


def test_late_items_score_higher(spark, sample, folder):
    scored = sorted_rows(late_registration_model(spark, sample, output=folder.path))
    assert [row[:2] for row in scored] == run_reference_sql(
        sample, late_registration_model, "held_out_items"
    )
    late, on_time = (
        [score for _, is_late, score in scored if is_late is label]
        for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(late, on_time)).mean() + 1) / 2
    assert auc > 0.72 and read_metrics(folder)["area_under_roc"] == pytest.approx(
        auc, abs=1e-3
    )


def test_late_registration_feature_count_is_bounded_by_category_count(
    spark, tmp_path, folder
):
    stage = [shipment(f"P{n}", "AR1", "04-01", "04-03", site_id=n) for n in range(100)]
    registry_tables = registry(
        *((f"P{n}", "AR1", ("04-04", "04-20")[n % 2]) for n in range(100))
    )
    source = write_tables(tmp_path, shipment_stage=stage, **registry_tables)
    late_registration_model(spark, source, output=folder.path)
    # 100 sites, 100 clients, one category for each remaining feature, and the constant term.
    assert (
        150 < PipelineModel.load((folder / "model").path).stages[-1].numFeatures <= 205
    )


def test_equipment_is_learned_from_serials(spark, sample, folder):
    loggers = sorted_rows(equipment_model(spark, sample, output=folder.path))
    assert [row[:3] for row in loggers] == run_reference_sql(
        sample, equipment_model, "declared_equipment"
    )
    accuracy = mean(
        pred == label for _, label, held_out, pred in loggers if held_out and label
    )
    assert accuracy > 0.93 and read_metrics(folder)["accuracy"] == pytest.approx(
        accuracy
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    stage = [shipment("A", "QN1", "04-01", declared_equipment="Syos")]
    stage += [
        shipment("A", f"QN{n}", "05-01", declared_equipment="New") for n in range(2, 9)
    ]
    predictions_df = equipment_model(
        spark, write_tables(tmp_path, shipment_stage=stage)
    )
    assert set(sorted_rows(predictions_df, "predicted")) == {("Syos",)}


def test_equipment_model_learns_rarest_of_many_classes(spark, tmp_path):
    def make_serial(class_id: int, number: int) -> str:
        return f"{chr(0x4E00 + class_id) * 4}{number}"

    class_counts = [3] * 1_000 + [2]
    stage = [
        shipment(
            "A",
            make_serial(class_id, n),
            "04-01",
            declared_equipment=f"type {class_id}",
        )
        for class_id, count in enumerate(class_counts)
        for n in range(count)
    ]
    source = write_tables(
        tmp_path, shipment_stage=[*stage, shipment("A", make_serial(1_000, 7))]
    )
    held_out_df = equipment_model(spark, source).filter("held_out")
    assert sorted_rows(held_out_df, "predicted") == [("type 1000",)]


def test_transit_time_model_beats_median_baseline(spark, sample, folder):
    trips = sorted_rows(transit_time_model(spark, sample, output=folder.path))
    reference_rows = run_reference_sql(sample, transit_time_model, "trip_hours")
    assert [row[:3] for row in trips] == [
        row[:3] for row in reference_rows if row[3] == "held_out"
    ]
    assert all(0 < row[3] < 1_000 for row in trips)
    baseline = median(
        hours for *_, hours, split in reference_rows if split == "learning"
    )
    median_error = median(abs(actual - pred) for *_, actual, pred in trips if actual)
    assert median_error < 0.8 * median(
        abs(actual - baseline) for *_, actual, _ in trips if actual
    )
    assert read_metrics(folder)["median_error_hours"] == pytest.approx(
        median_error, rel=0.01
    )


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, sample, folder):
    rows = sorted_rows(delivery_volume_forecast(spark, sample, output=folder.path))
    reference_rows = run_reference_sql(
        sample, delivery_volume_forecast, "daily_deliveries"
    )
    daily_counts = {(state, day): count for state, day, count in reference_rows}
    assert len(rows) == 27 * 28
    for state, day, actual, baseline, forecast in rows:
        baseline_day = parse_time("05-27").date() + timedelta(
            (day - parse_time("05-27").date()).days % 7
        )
        assert actual == daily_counts.get((state, day), 0)
        assert baseline == daily_counts.get((state, baseline_day), 0)
        assert forecast >= 0
    assert read_metrics(folder)["forecast_error"] == pytest.approx(
        sum(abs(r[4] - r[2]) for r in rows)
    )
    assert read_metrics(folder)["forecast_error"] < sum(abs(r[3] - r[2]) for r in rows)

    tables = Tables(spark, sample)
    history_df = tables["shipment_stage"].filter("delivered_at < '2026-06-03'")
    history_only_forecast_df = delivery_volume_forecast(
        spark, tables.replace(shipment_stage=history_df)
    )
    assert [row[4] for row in sorted_rows(history_only_forecast_df)] == [
        row[4] for row in rows
    ]


def test_forecast_uses_history_older_than_one_quarter(spark, tmp_path):
    def run_forecast(weekly_counts: list[int]) -> float:
        days = [
            f"{parse_time('05-27') - timedelta(weeks=lag):%m-%d}"
            for lag in range(len(weekly_counts))
        ]
        stage = [
            shipment("A", "S", delivered=day, state="SP" if n < count else "RJ")
            for day, count in zip(days, weekly_counts)
            for n in range(9)
        ]
        source = write_tables(tmp_path / str(len(weekly_counts)), shipment_stage=stage)
        first_day_df = delivery_volume_forecast(spark, source).filter(
            "state = 'SP' AND day = '2026-06-03'"
        )
        return first_day_df.first().forecast

    assert (run_forecast([1, 5] * 6), run_forecast([1, 5] * 6 + [5] * 8)) == (1, 5)


def test_linkage_distinguishes_injected_typos_from_coincidental_matches(
    spark, tmp_path
):
    # Mix synthetic typos with loggers that are legitimately reused on other orders.
    rng = random.Random(6)
    stage = []
    entries = []
    true_links = set()

    def format_day(offset: int) -> str:
        return f"{parse_time('01-10') + timedelta(offset):%m-%d}"

    def make_order_code() -> str:
        return f"P{rng.randrange(10**8):08d}"

    serials = [f"SY{rng.randrange(10**8):08d}" for _ in range(1_500)]
    for _ in range(4_000):
        order = make_order_code()
        logger = rng.choice(serials)
        day_offset = rng.randrange(300)
        random_value = rng.random()
        stage.append(shipment(order, logger, delivered=format_day(day_offset)))
        typos = [
            (order, logger[:-1]),
            (order + "7", logger),
            (make_order_code(), logger),
        ]
        entered_pair = (
            rng.choice([*typos, (order.lower(), logger)])
            if random_value < 0.1
            else (order, logger)
        )
        if random_value < 0.1:
            true_links.add((order, logger, *entered_pair))
        if random_value < 0.85:
            entries.append((*entered_pair, format_day(day_offset + rng.randrange(3))))
    for _ in range(1_500):
        entries.append(
            (make_order_code(), rng.choice(serials), format_day(rng.randrange(300)))
        )

    source = write_tables(tmp_path, shipment_stage=stage, **registry(*entries))
    links_df = learned_pair_linkage(spark, source)
    match_probs = {row[:4]: row[-1] for row in sorted_rows(links_df)}
    predicted_links = {link for link, prob in match_probs.items() if prob > 0.5}
    assert len(match_probs) > 1.3 * len(true_links) and all(
        0 <= p < 1 for p in match_probs.values()
    )
    assert len(predicted_links & true_links) > 0.95 * max(
        len(predicted_links), len(true_links)
    )


def test_linkage_normalizes_both_sides_and_keeps_all_candidates(
    spark, tmp_path, folder
):
    # Several pending orders share a placeholder serial with unmatched entries from two dates.
    stage = [shipment(f"PEND{n}{n}", "sem logger") for n in range(5)] + [
        shipment("DONE", "S1")
    ]
    unmatched = [
        ("PEND001", "05-04"),
        ("AAA", "05-04"),
        ("BBB", "05-04"),
        ("CCC", "05-05"),
    ]
    registry_tables = registry(
        ("DONE", "S1", None), *((code, "sem logger", day) for code, day in unmatched)
    )
    source = write_tables(tmp_path, shipment_stage=stage, **registry_tables)
    links = learned_pair_linkage(spark, source, output=folder.path).collect()
    members = sorted_rows(
        pq.read_table(Path(folder, "filings")), "filing", "registry_order"
    )

    explicit_links = (row for row in links if row.registry_order)
    match_probs = {
        (row.order_key, row.registry_order): row.match_probability
        for row in explicit_links
    }
    for row in (row for row in links if not row.registry_order):
        group_pairs = {
            (row.order_key, order) for filing, order in members if filing == row.filing
        }
        assert len(group_pairs - match_probs.keys()) == row.alike
        match_probs = dict.fromkeys(group_pairs, row.match_probability) | match_probs
    assert len(match_probs) == 5 * 4 and min(match_probs.values()) > 0
    total_prob_by_order = Counter()
    for order_pair, prob in match_probs.items():
        total_prob_by_order.update(dict.fromkeys(order_pair, prob))
    assert max(total_prob_by_order.values()) < 1
