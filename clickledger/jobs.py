"""Registry of jobs by name. Each takes a session and an input folder and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from clickledger.analysis import (
    aliases,
    allocation,
    breakdowns,
    budgets,
    drivers,
    estimates,
    labels,
    rankings,
    timelines,
)
from clickledger.audits import campaigns, corrections, feeds
from clickledger.models import (
    conversions,
    experiments,
    forecast,
    media_mix,
    products,
    response_curves,
    segments,
)
from clickledger.plans import (
    backfill,
    deliveries,
    digest,
    facts,
    incremental,
    refresh,
    reports,
    restatements,
)
from clickledger.streaming import alerts, daily, ingest, live_tables

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        refresh.daily_refresh,
        facts.build_facts,
        facts.build_facts_corrected,
        facts.fact_export,
        facts.prepare_direct_spend,
        facts.prepare_ga_spend,
        facts.prepare_crm_outcomes,
        digest.digest_table,
        digest.digest_table_corrected,
        digest.digest_html,
        reports.daily_report,
        reports.daily_yandex_report,
        reports.daily_google_report,
        reports.source_mtd_report,
        reports.product_day_vs_mtd,
        reports.unclassified_yesterday,
        reports.weekly_report,
        reports.weekly_report_corrected,
        reports.monthly_report,
        reports.campaign_day_vs_7d,
        reports.campaign_day_vs_7d_corrected,
        reports.detail_report,
        reports.detail_report_csv,
        reports.campaign_comparison_csv,
        deliveries.read_direct_files,
        deliveries.read_ga_files,
        deliveries.read_crm_files,
        deliveries.feed_file_validation,
        deliveries.files_to_daily_report,
        deliveries.files_daily_refresh,
        deliveries.files_to_facts,
        incremental.incremental_fact_refresh,
        incremental.update_stored_facts,
        restatements.restatement_upsert,
        restatements.restated_daily_report,
        backfill.campaign_7d_backfill,
        backfill.product_mtd_backfill,
        feeds.feed_row_accounting,
        feeds.repeated_row_audit,
        feeds.feed_coverage_calendar,
        feeds.late_arrival_curve,
        feeds.daily_report_revisions,
        campaigns.blocked_campaign_audit,
        campaigns.spend_outcome_mismatches,
        corrections.correction_impact,
        labels.rule_based_labels,
        labels.product_label_history,
        breakdowns.geo_type_report,
        breakdowns.direct_impression_report,
        breakdowns.kpi_cube,
        rankings.top_campaigns_per_product,
        rankings.campaign_cost_concentration,
        timelines.campaign_week_over_week,
        timelines.campaign_flights,
        timelines.campaign_payback,
        timelines.campaign_cost_spikes,
        timelines.campaign_goal_droughts,
        estimates.approx_active_campaigns,
        estimates.approx_cpc_quantiles,
        estimates.approx_heavy_campaigns,
        aliases.campaign_alias_groups,
        aliases.merged_campaign_report,
        budgets.budget_reallocation,
        drivers.cpo_change_drivers,
        allocation.unlabelled_outcome_allocation,
        ingest.stream_file_ingest,
        ingest.stream_spend_dedup,
        daily.stream_daily_report,
        live_tables.stream_campaign_day_upsert,
        live_tables.stream_load_monitor,
        alerts.stream_unclassified_alerts,
        products.predict_campaign_product,
        conversions.conversion_model,
        forecast.month_end_cost_forecast,
        response_curves.spend_response_curves,
        segments.campaign_segments,
        media_mix.media_mix_attribution,
        media_mix.regional_media_mix,
        experiments.holdout_lift,
    )
}
