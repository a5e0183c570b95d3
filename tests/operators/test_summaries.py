from datetime import date

import pytest

from coldtally.operators import order_summary, summaries
from coldtally.operators.order_summary import summarize_orders
from coldtally.operators.reconcile import Reconciliation
from tests.support.results import sorted_rows
from tests.support.tables import shipment, write_tables


@pytest.fixture(scope="module")
def pending(scattered, tmp_path_factory):
    road = {"transport_mode": "rodo"}
    multimodal = {"transport_mode": "multi"}
    stage = [
        shipment(
            "A",
            "SY2",
            "06-02 08:00",
            "06-03 09:00",
            state="",
            packaging=" Caixa",
            **road,
        ),
        shipment(
            "A",
            "SY1",
            "05-26 10:00",
            "05-27 00:00",
            state="RJ",
            packaging="Caixa",
            **multimodal,
        ),
        shipment(
            "A",
            "SY3",
            "05-20 10:00",
            "05-26 23:59",
            state="BA",
            packaging="NaN",
            **road,
        ),
        shipment("B ", "SY4", None, None, packaging=" nan "),
        shipment(
            "B ", "SY4", "04-30 12:00", "05-01 12:00", state="MG", packaging="Bolsa"
        ),
        shipment(
            "B ", None, "04-30 12:00", "05-31", state="AC", declared_equipment="Syos"
        ),
        shipment(None, "SY5", None, None),
    ]
    source = write_tables(tmp_path_factory.mktemp("tables"), shipment_stage=stage)
    return Reconciliation(scattered, source).pending_of("Syos")


def test_order_summary_compares_dates_chronologically(pending):
    null_order, a, b = summarize_orders(pending).orderBy("order_code").collect()
    assert a[:6] == ("A", 3, "RJ", "MultiModal, Rodoviário", "Caixa", "")
    assert a[6:] == (
        "20/05/2026",
        "02/06/2026",
        "26/05/2026",
        "03/06/2026",
        "SY1, SY2, SY3",
        1,
    )
    assert (b.state, b.packagings, b.loggers) == ("MG", "Bolsa, nan", ", SY4, SY4")
    assert (b.collected_min, b.position) == ("30/04/2026", 2)
    assert tuple(null_order) == ("", 1, *[""] * 8, "SY5", 3)


def test_order_summary_can_compare_dates_as_text(pending):
    _, a, b = (
        summarize_orders(pending, date_order="text").orderBy("order_code").collect()
    )
    assert (a.collected_min, a.collected_max, a.position) == (
        "02/06/2026",
        "26/05/2026",
        2,
    )
    assert (b.collected_min, b.delivered_min, b.position) == ("", "01/05/2026", 1)


SERIALS = [f"SY{n % 7_000}" for n in range(9_000)]
BOXES = ["C" * 4_000, *(f"Caixa especial {n}" for n in range(150))]


@pytest.fixture(scope="module")
def large_order(scattered, tmp_path_factory):
    boxes = [*BOXES, *[BOXES[0]] * len(SERIALS)]
    stage = [
        shipment("A", serial, packaging=box) for serial, box in zip(SERIALS, boxes)
    ]
    folder = tmp_path_factory.mktemp("tables")
    source = write_tables(folder, shipment_stage=[*stage, shipment("B", "SY1")])
    return Reconciliation(scattered, source).pending_of("Syos")


def test_order_spanning_many_partitions_yields_one_row(large_order):
    large, small = summarize_orders(large_order).orderBy("position").collect()
    assert (large.row_count, large.loggers) == (9_000, ", ".join(sorted(SERIALS)))
    assert large.packagings == ", ".join(sorted(BOXES))
    assert (small.order_code, small.loggers, small.position) == ("B", "SY1", 2)


def test_oversized_order_raises_error_with_order_code(large_order, monkeypatch):
    monkeypatch.setattr(order_summary, "MAX_LINE_BYTES", 50_000)
    with pytest.raises(Exception, match="order 'A' is too large for one line"):
        summarize_orders(large_order).collect()


def test_part_length_splits_lists_into_numbered_parts(large_order):
    summary_df = summarize_orders(large_order, part_length=2_000).orderBy(
        "position", "part"
    )
    *large_parts, small = summary_df.collect()
    assert [row.part for row in large_parts] == list(range(1, len(large_parts) + 1))
    assert {(row.row_count, row.position) for row in large_parts} == {(9_000, 1)}
    assert ", ".join(row.loggers for row in large_parts) == ", ".join(sorted(SERIALS))
    packagings = ", ".join(row.packagings for row in large_parts if row.packagings)
    assert packagings == ", ".join(sorted(BOXES))
    assert max(len(row.loggers) for row in large_parts) < 2_010
    assert (small.order_code, small.loggers, small.position, small.part) == (
        "B",
        "SY1",
        2,
        1,
    )


def test_order_pending_count_excludes_null_loggers_and_null_orders(pending):
    counts_df = summaries.with_order_pending(pending, pending)
    counts = set(sorted_rows(counts_df, "order_code", "order_pending"))
    assert counts == {("A", 3), ("B ", 2), (None, None)}


def test_order_in_multiple_buckets_counts_once_in_total(pending):
    summary_df = summaries.summarize_cutoff(
        pending, date(2026, 5, 27), ["Syos", "Ares"]
    )
    assert sorted_rows(summary_df.filter("equipment = 'Syos'").drop("equipment")) == [
        (1, "Antes de 27/05/2026", 2, 2),
        (2, "A partir de 27/05/2026", 2, 3),
        (3, "Sem data de entrega", 2, 2),
        (4, "Total", 3, 7),
    ]
    assert (
        sorted_rows(summary_df.filter("equipment = 'Ares'"), "orders", "loggers")
        == [(0, 0)] * 4
    )
