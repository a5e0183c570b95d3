import pytest

from coldtally.operators.reconcile import Reconciliation
from tests.support.results import sorted_rows
from tests.support.tables import registry, shipment, write_tables


@pytest.fixture(scope="module")
def recon(spark, tmp_path_factory):
    stage = [
        shipment("A\t", " SY1"),
        shipment("A", "SY1", delivered="05-10 23:00", site_id=2),
        shipment("A", "SY1", delivered="06-01", is_delivered=False, site_id=3),
        shipment("A", "sy1"),
        shipment("B", "AR1", delivered=None),
        shipment("C", "AR2", is_delivered=False),
        shipment("X", "AR3"),
        shipment(" ", "AR4"),
    ]
    registry_tables = registry(
        ("\xa0A", "SY1 ", "05-12 23:59"),
        ("A", "SY1", "05-13 00:00"),
        ("B", "AR1", "05-01"),
        ("C", "AR2", "05-01"),
        ("X", "AR3", "05-01"),
        (" ", "AR4", "05-01"),
        ("F", "AR5", None),
    )
    exclusions = [(" X", None), ("X", None)]
    folder = tmp_path_factory.mktemp("tables")
    return Reconciliation(
        spark,
        write_tables(
            folder, shipment_stage=stage, sla_exclusions=exclusions, **registry_tables
        ),
    )


def test_join_keys_are_trimmed_and_case_sensitive_and_blanks_never_match(recon):
    assert sorted_rows(recon.pending, "order_code", "logger") == [
        (" ", "AR4"),
        ("A", "sy1"),
    ]


def test_duplicate_registration_does_not_duplicate_stage_rows(recon):
    status_counts = dict(recon.shipments.groupBy("status").count().collect())
    assert status_counts == {"inserido": 4, "pendente": 2, "em_transito": 2}


def test_registry_only_pairs_exclude_in_transit_shipments(recon):
    assert sorted_rows(recon.registry_only_pairs) == [("F", "AR5", 1, None)]


def test_sla_counts_calendar_days_from_latest_delivery(recon):
    items = sorted_rows(
        recon.sla_items("site_id"), "item_id", "site_id", "days", "on_time"
    )
    assert items == [(1, 2, 2, True), (2, 2, 3, False), (3, 1, None, False)]
    assert sorted_rows(
        recon.sla_items(deadline_days=3).filter("on_time"), "item_id"
    ) == [(1,), (2,)]
