"""Catalog of all jobs, grouped by subject."""

from coldtally.models.effects import adjusted_sla_rates
from coldtally.models.equipment import equipment_model
from coldtally.models.late_registration import late_registration_model
from coldtally.models.linkage import learned_pair_linkage
from coldtally.models.segments import site_segments
from coldtally.models.transit_time import transit_time_model
from coldtally.models.volume import delivery_volume_forecast
from coldtally.plans.archive.history import (
    snapshot_diff,
    snapshot_status_history,
    snapshot_trend,
)
from coldtally.plans.archive.replay import snapshot_panels
from coldtally.plans.archive.scans import (
    snapshot_audit,
    snapshot_scan_sla,
    snapshot_scan_stage,
)
from coldtally.plans.backlog.aging import (
    backlog_aging,
    backlog_daily,
    site_pending_spikes,
)
from coldtally.plans.backlog.breakdowns import (
    approx_distinct_summaries,
    audit_sample,
    pending_cube,
    top_pending_orders,
)
from coldtally.plans.changes.merges import registry_merge_changes, stage_merge_changes
from coldtally.plans.changes.partitions import month_partition_refresh
from coldtally.plans.changes.statuses import incremental_reconcile
from coldtally.plans.corrections.backfill import registration_backfill
from coldtally.plans.corrections.misfiling import misfiled_loggers
from coldtally.plans.corrections.mixups import mixup_groups
from coldtally.plans.corrections.typos import typo_assignment, typo_candidates
from coldtally.plans.dashboard.charts import (
    category_counts,
    dashboard_panels,
    state_map,
)
from coldtally.plans.dashboard.filtering import filter_totals, sla_filter, stage_filter
from coldtally.plans.dashboard.publishing import site_pages_publish
from coldtally.plans.dashboard.snapshot import dashboard_refresh, snapshot_metadata
from coldtally.plans.fleet.size import rolling_fleet_size
from coldtally.plans.fleet.trips import (
    logger_double_booking,
    logger_trips,
    overdue_in_transit,
)
from coldtally.plans.quality.registry import registry_integrity_audit
from coldtally.plans.quality.stage import (
    classify_labels,
    overused_keys,
    stage_deduplicate,
    stage_quality_profile,
)
from coldtally.plans.reconciliation.load import reconcile_load
from coldtally.plans.reconciliation.orders import (
    order_completeness,
    pending_causes,
    registered_orders,
    registry_only_pairs,
    unregistered_orders,
)
from coldtally.plans.reconciliation.screen import registered_pair_screen
from coldtally.plans.reports.listing import pending_listing, source_fallback
from coldtally.plans.reports.pending import (
    all_reports_run,
    pending_report,
    prefix_report,
    unregistered_report,
)
from coldtally.plans.reports.summaries import (
    cutoff_summary,
    dimension_summaries,
    order_summary,
    order_summary_text_dates,
    pending_by_state,
    report_totals,
    unregistered_order_summary,
)
from coldtally.plans.reports.workbooks import site_workbooks
from coldtally.plans.sla.delays import (
    delay_quantiles,
    registration_survival,
    sla_deadline_sensitivity,
)
from coldtally.plans.sla.measures import (
    sla_breakdown,
    sla_exclusion_impact,
    sla_measure,
    sla_rate_by_month,
)
from coldtally.plans.sla.scorecards import client_scorecard, site_weekly_output
from coldtally.plans.transfers.files import stage_csv_export, stage_upload_ingest
from coldtally.plans.transfers.registry import registry_database_extract
from coldtally.streaming.pages import stream_page_ingest
from coldtally.streaming.reconciliation import (
    stream_pending_reconcile,
    stream_sla_breach_alerts,
)
from coldtally.streaming.registrations import (
    stream_daily_registrations,
    stream_registration_sessions,
)
from coldtally.streaming.shipments import stream_feed_cleaning, stream_stage_upsert

JOBS_BY_SUBJECT = {
    "reconciliation": [
        reconcile_load,
        registered_orders,
        unregistered_orders,
        registry_only_pairs,
        order_completeness,
        pending_causes,
        registered_pair_screen,
    ],
    "reports": [
        pending_listing,
        source_fallback,
        pending_report,
        prefix_report,
        unregistered_report,
        all_reports_run,
        pending_by_state,
        order_summary,
        order_summary_text_dates,
        unregistered_order_summary,
        report_totals,
        dimension_summaries,
        cutoff_summary,
        site_workbooks,
    ],
    "dashboard": [
        dashboard_panels,
        category_counts,
        state_map,
        stage_filter,
        sla_filter,
        filter_totals,
        site_pages_publish,
        snapshot_metadata,
        dashboard_refresh,
    ],
    "archive": [
        snapshot_trend,
        snapshot_diff,
        snapshot_status_history,
        snapshot_panels,
        snapshot_audit,
        snapshot_scan_stage,
        snapshot_scan_sla,
    ],
    "sla": [
        sla_deadline_sensitivity,
        registration_survival,
        delay_quantiles,
        sla_measure,
        sla_exclusion_impact,
        sla_rate_by_month,
        sla_breakdown,
        client_scorecard,
        site_weekly_output,
    ],
    "backlog": [
        backlog_aging,
        backlog_daily,
        site_pending_spikes,
        pending_cube,
        top_pending_orders,
        audit_sample,
        approx_distinct_summaries,
    ],
    "fleet": [
        rolling_fleet_size,
        logger_trips,
        logger_double_booking,
        overdue_in_transit,
    ],
    "quality": [
        registry_integrity_audit,
        stage_quality_profile,
        stage_deduplicate,
        classify_labels,
        overused_keys,
    ],
    "corrections": [
        registration_backfill,
        misfiled_loggers,
        mixup_groups,
        typo_candidates,
        typo_assignment,
    ],
    "changes": [
        stage_merge_changes,
        registry_merge_changes,
        month_partition_refresh,
        incremental_reconcile,
    ],
    "transfers": [
        stage_upload_ingest,
        stage_csv_export,
        registry_database_extract,
    ],
    "streaming": [
        stream_page_ingest,
        stream_pending_reconcile,
        stream_sla_breach_alerts,
        stream_daily_registrations,
        stream_registration_sessions,
        stream_stage_upsert,
        stream_feed_cleaning,
    ],
    "models": [
        adjusted_sla_rates,
        equipment_model,
        late_registration_model,
        learned_pair_linkage,
        site_segments,
        transit_time_model,
        delivery_volume_forecast,
    ],
}

JOBS = {job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs}
