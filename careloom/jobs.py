"""Job registry for the CLI. Each job takes `(spark, source_dir, ...)`."""

from careloom.contacts import cases, order_timeline, reasons, service, staffing
from careloom.failures import cancellations, causes, partners, rates
from careloom.help_centre import navigation, retyping, self_service
from careloom.models import (
    attribute_effects,
    handling_time,
    order_rejection,
    partner_segments,
    reason_suggestion,
    sentiment,
    session_escalation,
    topics,
    volume_forecast,
)
from careloom.plans import extracts, late_sessions, latest_legs, refresh
from careloom.quality import (
    completeness,
    drift,
    keys,
    quarantine,
    reconciliation,
    tracing,
    validation,
)
from careloom.reports import (
    care_kpis,
    contact_performance,
    csat_attributes,
    fail_rate,
    order_journey,
    order_totals,
    overall_follow,
    session_level,
)
from careloom.satisfaction import attributes, comments, scores
from careloom.sketches import (
    distinct_orders,
    heavy_partners,
    queue_times,
    review_sample,
)
from careloom.streaming import counters, orders, sessions

AREAS = {
    "Report tables": (
        session_level.session_level,
        contact_performance.contact_performance,
        overall_follow.overall_follow,
        csat_attributes.csat_attributes,
        fail_rate.fail_rate_v3,
        fail_rate.fail_rate_v2,
        order_journey.order_care_journey,
        overall_follow.survey_daily_scores,
        fail_rate.failed_order_details,
        order_totals.order_totals_by_period,
        care_kpis.care_kpis_weekly,
    ),
    "Refreshes": (
        refresh.refresh_all_reports,
        late_sessions.session_level_late_rows,
        latest_legs.ops_contacts_upsert,
        extracts.dashboard_extracts,
    ),
    "Data quality": (
        validation.source_validation,
        quarantine.contact_quarantine,
        keys.order_id_match_audit,
        keys.join_fanout_audit,
        keys.unmapped_reason_codes,
        completeness.filing_lag_audit,
        completeness.source_volume_gaps,
        completeness.rejection_record_coverage,
        reconciliation.local_utc_day_shift,
        reconciliation.delivery_type_crosswalk,
        reconciliation.country_name_history,
        reconciliation.fail_rate_version_diff,
        tracing.report_reconciliation,
        drift.source_label_drift,
    ),
    "Failed orders": (
        rates.fail_rate_by_period,
        rates.fail_rate_by_actor,
        rates.fail_rate_spikes,
        causes.fail_rate_mix_shift,
        causes.fail_rate_root_causes,
        partners.worst_partners,
        partners.partner_failure_streaks,
        partners.darkstore_support_load,
        cancellations.rejection_timing,
        cancellations.cancellation_types,
        cancellations.customer_issue_outcomes,
        cancellations.failure_support_cost,
    ),
    "Contacts": (
        reasons.contact_subtotals,
        reasons.contact_reason_pareto,
        reasons.contact_reason_movers,
        reasons.fcr_by_reason,
        service.handling_time_percentiles,
        service.resolution_times,
        service.sla_by_line,
        service.contact_transfers,
        service.contact_backlog_hourly,
        staffing.agent_staffing_plan,
        order_timeline.agent_cancellations,
        order_timeline.notice_before_contact,
        order_timeline.repeat_contact_episodes,
        order_timeline.time_to_first_contact,
        cases.care_cases,
    ),
    "Help centre": (
        self_service.self_service_rate,
        self_service.article_deflection,
        self_service.layout_escalation_effect,
        navigation.help_centre_funnel,
        navigation.navigation_transitions,
        navigation.top_paths_to_contact,
        navigation.page_escalation_probability,
        retyping.contact_retyping,
        retyping.reason_retyping_matrix,
    ),
    "Satisfaction": (
        scores.csat_by_reason,
        scores.csat_by_wait,
        scores.survey_response_by_layout,
        scores.csat_response_weighting,
        attributes.csat_attribute_ranking,
        attributes.csat_attribute_pairs,
        comments.csat_comment_terms,
    ),
    "Live tables": (
        sessions.stream_session_enrichment,
        sessions.stream_help_bursts,
        counters.stream_contacts_hourly,
        counters.stream_csat_daily,
        counters.stream_fail_rate_alerts,
        orders.stream_order_issue_state,
        orders.stream_rejected_in_chat,
    ),
    "Estimates and samples": (
        distinct_orders.approx_order_totals,
        distinct_orders.approx_channel_overlap,
        queue_times.approx_queue_quantiles,
        heavy_partners.approx_heavy_failing_partners,
        review_sample.contact_review_sample,
    ),
    "Models": (
        order_rejection.order_rejection_risk,
        session_escalation.session_escalation_risk,
        handling_time.handling_time_estimate,
        sentiment.comment_sentiment,
        attribute_effects.csat_attribute_drivers,
        volume_forecast.contact_volume_forecast,
        partner_segments.partner_failure_segments,
        topics.comment_topics,
        reason_suggestion.contact_reason_suggestion,
    ),
}

JOBS = {job.__name__: job for jobs in AREAS.values() for job in jobs}
