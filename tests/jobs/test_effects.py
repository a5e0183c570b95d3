"""Tests for the computational cost of fitting site and client effects."""

from coldtally.models.effects import adjusted_sla_rates
from tests.support.plans import capture_plans
from tests.support.tables import registry, shipment, write_tables


def test_sites_with_disjoint_clients_converge_quickly_without_sort_merge_join(
    scattered, tmp_path
):
    stage = [
        shipment(f"P{site}-{n % 3}", f"AR{n}", site_id=site)
        for site in range(8)
        for n in range(20 * site + 10)
    ]
    days = ("05-04", "05-20", "05-04")
    registry_tables = registry(
        *((r["order_code"], r["logger"], days[r["site_id"] % 3]) for r in stage)
    )
    source = write_tables(tmp_path, shipment_stage=stage, **registry_tables)
    plans = capture_plans(scattered, lambda: adjusted_sla_rates(scattered, source))
    iteration_plans = [plan for plan in plans if "CollectMetrics" in plan]
    assert 0 < len(iteration_plans) <= 3 and not any(
        "SortMergeJoin" in plan for plan in iteration_plans
    )
