"""Test jobs on small datasets with hand-computed results, covering ties, nulls and boundaries."""

import json

import pytest

from coldtally.jobs import JOBS
from tests.support.results import sorted_rows
from tests.support.tables import parse_time, page, registry, shipment, write_tables

IN_TRANSIT = {"is_delivered": False}


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables and return its rows as a set, optionally selecting columns."""

    def run_job(name: str, columns: str = "", **tables) -> set[tuple]:
        rows = sorted_rows(
            JOBS[name](spark, write_tables(tmp_path, **tables)), *columns.split()
        )
        assert len(rows) == len(set(rows))
        return set(rows)

    return run_job


def day(text: str):
    return parse_time(text).date()


def test_unregistered_orders(run):
    stage = [shipment(order, "SY1") for order in ("A", " A", "b", "C", "D", " ", None)]
    stage += [shipment("E", "AR1"), shipment("F", "SY1", **IN_TRANSIT)]
    registry_tables = registry(
        ("B", "SY1", None), ("C\t", "other", None), ("D", " ", None)
    )
    assert run("unregistered_orders", shipment_stage=stage, **registry_tables) == {
        ("A",),
        ("b",),
        ("D",),
    }


def test_report_totals(run):
    stage = [shipment(order, "SY1") for order in ("A", "A", "B", "B ", None)] + [
        shipment("A", "x")
    ]
    totals = run("report_totals", shipment_stage=stage, **registry(("A", "AR9", None)))
    assert totals == {("syos", 4, 5), ("outros", 1, 1), ("unregistered", 2, 3)}


def test_prefix_report(run):
    stage = [
        shipment("A", " xk", "05-02", "05-26 23:59"),
        shipment("A", " xk", "05-02", "05-27 00:00"),
        shipment("A", None, "05-02", None),
        shipment(None, "q", None, None),
        shipment("A", "SY1"),
    ]
    columns = "logger_prefix order_pending bucket position"
    assert run("prefix_report", columns, shipment_stage=stage) == {
        (" X", 2, "before", 1),
        (" X", 2, "after", 1),
        ("", 2, "undated", 3),
        ("Q", None, "undated", 4),
    }


def test_order_summary_text_dates(run):
    stage = [
        shipment("A", "SY1", None, "06-01"),
        shipment("A", "SY2", "05-09", "05-20"),
    ]
    stage.append(shipment("B", "SY3", "04-01", "04-30"))
    columns = "scope order_code collected_min delivered_min delivered_max position"
    assert run("order_summary_text_dates", columns, shipment_stage=stage) == {
        ("all", "B", "01/04/2026", "30/04/2026", "30/04/2026", 1),
        ("all", "A", "", "01/06/2026", "20/05/2026", 2),
        ("before", "B", "01/04/2026", "30/04/2026", "30/04/2026", 1),
        ("before", "A", "09/05/2026", "20/05/2026", "20/05/2026", 2),
        ("after", "A", "", "01/06/2026", "01/06/2026", 1),
    }


def test_category_counts(run):
    stage = [
        shipment("A", "x", packaging=label)
        for label in (None, "", "b", "Á", "A", "a", " ")
    ]
    stage.append(shipment("A", "SY1"))
    counts = run("category_counts", "field label total position", shipment_stage=stage)
    packaging_rows = sorted(
        (row for row in counts if row[0] == "packaging"), key=lambda row: row[3]
    )
    assert [row[1:3] for row in packaging_rows] == [
        ("Sem categoria", 3),
        *((label, 1) for label in " aAÁb"),
    ]
    assert ("equipment", "Syos", 8, 1) in counts


def test_state_map(run):
    stage = [
        shipment("A", "S", state=state)
        for state in (" sp", "SP", "Sp\t", "RJ", "XX", None)
    ]
    stage += [
        shipment("R", "S", state="SP"),
        shipment("A", "S", state="AC", **IN_TRANSIT),
    ]
    columns = "state delivered_rows pending_rows pending_rate region_share"
    assert run(
        "state_map", columns, shipment_stage=stage, **registry(("R", "S", None))
    ) == {
        ("SP", 4, 3, 0.75, 0.75),
        ("RJ", 1, 1, 1.0, 0.25),
        ("BA", 0, 0, None, None),
        ("AC", 0, 0, None, None),
        ("Sem categoria", 2, 2, 1.0, 1.0),
    }


def test_backlog_aging(run):
    days = [
        "07-02",
        "07-01 09:00",
        "06-29",
        "06-28 23:59",
        "06-24",
        "06-23",
        "06-01",
        "05-31",
    ]
    stage = [
        shipment("A", "SY1", delivered=timestamp)
        for timestamp in (*days, "04-02", "04-01")
    ]
    stage.append(shipment(None, "SY1", delivered=None))
    assert run(
        "backlog_aging", "age_band loggers orders max_age", shipment_stage=stage
    ) == {
        ("future", 1, 1, -1),
        ("0-2", 2, 1, 2),
        ("3-7", 2, 1, 7),
        ("8-30", 2, 1, 30),
        ("31-90", 2, 1, 90),
        ("91+", 1, 1, 91),
        ("undated", 1, 0, None),
    }


def test_site_pending_spikes(run):
    def make_week(site_id, delivered_at, n_pending, n_registered):
        orders = ["P"] * n_pending + ["R"] * n_registered
        return [
            shipment(order, "S", delivered=delivered_at, site_id=site_id)
            for order in orders
        ]

    stage = make_week(1, "05-10 23:59", 5, 5) + make_week(1, "05-11", 1, 3)
    stage += make_week(2, "05-10", 9, 0) + make_week(2, "05-11", 0, 4)
    stage += make_week(3, "05-10", 5, 5) + make_week(3, "05-11", 2, 5)
    stage += (
        make_week(4, "05-10", 5, 6)
        + make_week(4, "05-11", 0, 4)
        + make_week(5, "05-10", 20, 0)
    )
    spikes = run(
        "site_pending_spikes", shipment_stage=stage, **registry(("R", "S", None))
    )
    assert spikes == {(1, day("05-04"), 10, 5, 0.5, 0.25)}


def test_pending_cube(run):
    stage = [shipment("A", "SY1", state="SP"), shipment("A", "x", state="Todos")]
    stage.append(shipment(None, "x"))
    cube = run(
        "pending_cube", "rolled_up equipment state loggers orders", shipment_stage=stage
    )
    assert {row[1:] for row in cube if row[0] == 31} == {("Todos", "Todos", 3, 2)}
    by_equipment = {(row[1], *row[3:]) for row in cube if row[0] == 15}
    assert by_equipment == {("Syos", 1, 1), ("Outros", 2, 2)}
    assert {row[2] for row in cube if row[0] == 29} == {"SP", "Todos", ""}
    assert [sum(row[3] for row in cube if row[0] == n) for n in range(32)] == [3] * 32


def test_top_pending_orders(run):
    stage = [shipment("Z", "S")] * 5 + [
        shipment("Y", "S", delivered="05-02"),
        shipment(" ", "S"),
    ]
    stage += [
        shipment("A", "S", delivered=None),
        *(shipment(order, "S") for order in "BCDEFGHIJ"),
    ]
    top_orders = run(
        "top_pending_orders", "position order_key state_share", shipment_stage=stage
    )
    tied_orders = {(n, order, 1 / 16) for n, order in enumerate("YBCDEFGHI", 2)}
    assert top_orders == {(1, "Z", 5 / 16), *tied_orders}


def test_overdue_in_transit(run):
    def make_deliveries(state, hours):
        return [
            shipment(state, f"S{n}", "05-01", f"05-01 {h:02d}", state=state)
            for n, h in hours
        ]

    # A lane with 20 deliveries uses its own limit (rank 19); with 19, the global one (rank 38 of 39).
    stage = make_deliveries("SP", enumerate(range(1, 21))) + make_deliveries(
        "RJ", enumerate([2] * 18 + [23])
    )
    collection_times = {
        "SP": ("06-30 05:00", "06-30 04:30", None),
        "RJ": ("06-30 04:00", "06-30 03:00"),
    }
    for state, times in collection_times.items():
        stage += [
            shipment("T", f"{state} {t}", t, state=state, **IN_TRANSIT) for t in times
        ]
    overdue = run(
        "overdue_in_transit", "state elapsed_hours limit_hours", shipment_stage=stage
    )
    assert overdue == {("SP", 19.5, 19.0), ("RJ", 21.0, 20.0)}


def test_registry_integrity_audit(run):
    now = parse_time("05-01")
    items = [
        (21, 1, 11, now),
        (22, 2, 12, now),
        (23, None, 99, None),
        (24, 9, None, now),
    ]
    violations = run(
        "registry_integrity_audit",
        "row_id fault",
        registry_orders=[
            (1, "A", None),
            (2, " A", None),
            (3, "a", None),
            (4, " ", None),
        ],
        registry_devices=[(11, "S"), (12, "S\t"), (13, None)],
        registry_items=items,
    )
    assert violations == {
        *((2, "duplicate_code"), (3, "no_items"), (4, "blank_code"), (4, "no_items")),
        *((12, "duplicate_serial"), (13, "blank_serial"), (22, "duplicate_pair")),
        *((23, "null_order"), (23, "unknown_device"), (23, "no_time")),
        *((24, "unknown_order"), (24, "null_device")),
    }


TYPO_TABLES = {
    "shipment_stage": [
        shipment("A", logger) for logger in ("ab-12", "AB13", "XY45", "QQ1", "--")
    ],
    **registry(
        *(("A", s, None) for s in ("AB12", "AB14", "XY54", "QQ", "-")),
        ("B", "XY45", None),
    ),
}


def test_typo_candidates(run):
    assert run(
        "typo_candidates",
        "stage_logger registry_logger distance unambiguous",
        **TYPO_TABLES,
    ) == {
        ("ab-12", "AB12", 0, False),
        ("ab-12", "AB14", 1, False),
        ("AB13", "AB12", 1, False),
        ("AB13", "AB14", 1, False),
        ("QQ1", "QQ", 1, True),
    }


def test_typo_assignment(run):
    matches = run("typo_assignment", "stage_logger registry_logger", **TYPO_TABLES)
    assert matches == {("ab-12", "AB12"), ("AB13", "AB14"), ("QQ1", "QQ")}


# Deliveries are on a Friday. Item 1 is registered on Sunday, item 2 on Monday; item 3 is undated.
SLA_TABLES = {
    "shipment_stage": [
        *(shipment(order, "AR1", delivered="05-01 23:00") for order in "ABX"),
        shipment("C", "zz", delivered=None),
        shipment("X", "AR2", **IN_TRANSIT),
    ],
    **registry(
        *(("A", "AR1", "05-03 23:59"), ("B", "AR1", "05-04"), ("C", "zz", "05-02")),
        *(("X", "AR1", "05-02"), ("X", "AR1", None), ("X", "AR2", "05-02")),
    ),
    "sla_exclusions": [(code, None) for code in ("X", " X ", "a", " ", None)],
}


def test_sla_filter(run):
    filters = [
        {"filter_id": 1, "status": "pendente", "state": "AC", "equipment": "Todos"},
        {"filter_id": 2, "date_start": day("05-01")},
        {"filter_id": 3, "date_end": day("04-30")},
        {"filter_id": 4, "search_text": " r1 CLIENT of b"},
        {"filter_id": 5, "search_text": "%"},
    ]
    assert run(
        "sla_filter",
        "filter_id item_id status_sla",
        dashboard_filters=filters,
        **SLA_TABLES,
    ) == {
        *((1, 1, "dentro"), (1, 2, "fora"), (1, 3, "fora")),
        *((2, 1, "dentro"), (2, 2, "fora"), (3, 3, "fora"), (4, 2, "fora")),
    }


def test_sla_deadline_sensitivity(run):
    rows = run(
        "sla_deadline_sensitivity",
        "equipment clock deadline total on_time",
        **SLA_TABLES,
    )
    on_time = {"calendar": [0, 0, 1] + [2] * 8, "weekdays": [1] + [2] * 10}
    assert rows == {
        *(
            ("Ares", clock, n, 2, on_time[clock][n])
            for clock in on_time
            for n in range(11)
        ),
        *(("Outros", clock, n, 1, 0) for clock in on_time for n in range(11)),
    }


def test_sla_exclusion_impact(run):
    assert run("sla_exclusion_impact", **SLA_TABLES) == {("X", 2, 2, 1), ("a", 1, 0, 0)}


def test_sla_breakdown(run):
    rows = run("sla_breakdown", **SLA_TABLES)
    assert {row for row in rows if row[1] in ("equipment", "delivered_month")} == {
        ("all", "equipment", "Ares", 2, 1, 1, 1),
        ("all", "equipment", "Syos", 1, 0, 1, 2),
        ("all", "delivered_month", "2026-05", 2, 1, 1, 1),
        ("all", "delivered_month", "Sem categoria", 1, 0, 1, 2),
        ("ares", "equipment", "Ares", 2, 1, 1, 1),
        ("ares", "delivered_month", "2026-05", 2, 1, 1, 1),
    }


def make_page_row(
    page_id: int, timestamp: str, *statuses: str | None, **extra_fields
) -> tuple:
    stage = [
        {"pedido": " A", "logger": "S", "status": status, "uf": "SP"}
        for status in statuses
    ]
    return (
        page_id,
        1,
        parse_time(timestamp),
        page(json.dumps({"stage": stage, **extra_fields})),
    )


ITEM = {
    "pedido": " A",
    "equipamento": "Ares",
    "dias": float("nan"),
    "status_sla": "dentro",
}

# Chronological order: pages 9, 2, 3 (intentionally truncated), 4, 5 and 6.
PAGES = [
    make_page_row(9, "01-01", "pendente", "inserido"),
    make_page_row(2, "01-02", "pendente", "inserido", generatedAt="later"),
    (3, 1, parse_time("01-02"), "<html>const DATA = {"),
    make_page_row(4, "01-02", None),
    make_page_row(5, "01-05"),
    make_page_row(
        6,
        "01-06",
        "pendente",
        sla=[ITEM, ITEM],
        params={"slaPrazoDias": 3},
        generatedAt="now",
    ),
]


def test_snapshot_trend(run):
    columns = "page_id stage_records pending on_time pending_change unchanged"
    assert run("snapshot_trend", columns, dashboard_pages=PAGES) == {
        (9, 2, 1, 0, None, None),
        (2, 2, 1, 0, 0, True),
        (4, 1, 0, 0, -1, False),
        (5, 0, 0, 0, 0, False),
        (6, 1, 1, 2, 1, False),
    }


def test_snapshot_diff(run):
    columns = "page_id previous_page_id order_key change_kind old_status new_status"
    assert run("snapshot_diff", columns, dashboard_pages=PAGES) == {
        (4, 2, "A", "status_changed", "pendente", ""),
        (5, 4, "A", "removed", "", None),
        (6, 5, "A", "added", None, "pendente"),
    }


def test_snapshot_status_history(run):
    columns = "first_page_id status valid_from valid_to pages"
    assert run("snapshot_status_history", columns, dashboard_pages=PAGES) == {
        (9, "pendente", parse_time("01-01"), parse_time("01-02"), 2),
        (4, "", parse_time("01-02"), parse_time("01-05"), 1),
        (6, "pendente", parse_time("01-06"), None, 1),
    }


def test_snapshot_scan_sla(run):
    columns = "page_id record_no deadline_days pedido logger dias"
    records = run("snapshot_scan_sla", columns, dashboard_pages=PAGES)
    assert records == {(6, 1, 3, " A", None, None), (6, 2, 3, " A", None, None)}


def test_snapshot_panels(run):
    pages = [*PAGES, (7, 1, parse_time("01-07"), None)]
    assert run(
        "snapshot_panels", "panel label total on_time", dashboard_pages=pages
    ) == {
        *(
            (f"pending_{dim}", "Sem categoria", 1, None)
            for dim in ("equipment", "month", "thermal")
        ),
        ("pending_state", "SP", 1, None),
        ("sla_month", "Sem categoria", 2, 2),
    }


def test_source_fallback(run):
    pages = [
        *PAGES,
        (7, 2, parse_time("01-01"), page("{}")),
        (8, 2, parse_time("01-01"), ""),
    ]
    stage = [shipment("A", "SW1", site_id=site_id) for site_id in (1, 2, 2, 3)]
    db_source = "banco", "01/07/2026 00:00 (banco)"
    sources = run("source_fallback", dashboard_pages=pages, shipment_stage=stage)
    assert sources == {(1, "html", "now", 0), (2, *db_source, 2), (3, *db_source, 1)}
