from datetime import date

import pytest

from coldtally.operators.filters import (
    FILTERS_PER_SCAN,
    DashboardFilter,
    filter_sla,
    filter_stage,
)
from coldtally.operators.reconcile import Reconciliation
from tests.support.tables import registry, shipment, write_tables


@pytest.fixture(scope="module")
def recon(spark, tmp_path_factory):
    stage = [
        shipment("A", "SY1", "05-01", "05-31 23:59", state="SP"),
        shipment("A", "xk2", "06-01", "06-09", is_delivered=False),
        shipment("B_", "AR3", None, None),
    ]
    registry_tables = registry(("A", "SY1", "06-01"), ("B_", "AR3", "06-01"))
    folder = tmp_path_factory.mktemp("tables")
    return Reconciliation(
        spark, write_tables(folder, shipment_stage=stage, **registry_tables)
    )


@pytest.mark.parametrize(
    ("settings", "stage_rows", "sla_items"),
    [
        ({"status": "Todos", "search_text": " "}, "AR3 SY1 xk2", "AR3 SY1"),
        ({"date_end": date(2026, 5, 31)}, "AR3 SY1", "AR3 SY1"),
        (
            {"date_start": date(2026, 5, 31), "date_end": date(2026, 6, 1)},
            "SY1 xk2",
            "SY1",
        ),
        ({"equipment": "Syos"}, "SY1", "SY1"),
        ({"status": "pendente", "state": "RJ", "thermal_type": "x"}, "", "AR3 SY1"),
        ({"search_text": "\ta x"}, "xk2", ""),
        ({"search_text": "_"}, "AR3", "AR3"),
        ({"search_text": "1 client"}, "", "SY1"),
    ],
)
def test_filters_select_expected_stage_rows_and_sla_items(
    recon, settings, stage_rows, sla_items
):
    def format_logger_keys(df) -> str:
        return " ".join(sorted(row.logger_key for row in df.collect()))

    filters = [DashboardFilter(1, **settings)]
    assert (
        format_logger_keys(filter_stage(recon.labelled(recon.shipments), filters))
        == stage_rows
    )
    assert (
        format_logger_keys(
            filter_sla(recon.sla_items("equipment", "mode_label"), filters)
        )
        == sla_items
    )


@pytest.mark.parametrize("count", [0, 2 * FILTERS_PER_SCAN + 1])
def test_supports_any_number_of_filters(recon, count):
    filters = [DashboardFilter(filter_id, state="SP") for filter_id in range(count)]
    filtered = filter_stage(recon.labelled(recon.shipments), filters)
    assert sorted(row.filter_id for row in filtered.collect()) == list(range(count))
