"""Registry of the batch jobs available from the command line, keyed by name."""

from stallwatch.analytics.activity import rep_chat_sessions, rolling_active_doctors
from stallwatch.analytics.contacts import (
    contact_cooldown_replay,
    contact_outcomes,
    contact_window_violations,
    suggestion_uptake,
)
from stallwatch.analytics.coverage import (
    prefecture_coverage_rollup,
    rep_doctor_reach,
    untapped_hospitals,
)
from stallwatch.analytics.meetings import (
    answer_rate_by_doctor_recency,
    meeting_plan_attribution,
    time_to_first_meeting,
)
from stallwatch.analytics.onboarding import onboarding_milestones
from stallwatch.analytics.request_history import (
    hospital_response_times,
    meeting_stall_spells,
)
from stallwatch.analytics.subscriptions import (
    plan_retention_cohorts,
    plan_survival_curve,
    running_contracts_daily,
)
from stallwatch.analytics.suggestions import (
    ranked_candidates_export,
    suggestion_allocation,
    suggestions_by_active_doctors,
    upsell_top_hospitals,
)
from stallwatch.analytics.trial import contact_trial_effect
from stallwatch.audits.blind_spots import (
    hidden_stalled_requests,
    purchase_exclusion_reasons,
    reader_order_conflicts,
    repeated_contracts,
)
from stallwatch.audits.data_quality import (
    id_integrity_audit,
    meeting_code_distribution,
    time_text_audit,
)
from stallwatch.audits.hospitals import hospital_directory, hospitals_with_test_accounts
from stallwatch.models.cancellation import cancellation_risk_model
from stallwatch.models.recommender import hospital_recommender
from stallwatch.models.response import meeting_response_model
from stallwatch.models.segments import rep_segments
from stallwatch.models.uplift import contact_uplift_model
from stallwatch.network.influence import doctor_influence_rank
from stallwatch.network.territories import (
    similar_territories,
    territory_communities,
    territory_components,
)
from stallwatch.plans.daily_run import daily_followup_run
from stallwatch.plans.doctors import (
    active_doctors,
    doctor_enrichment,
    meeting_date_writeback,
)
from stallwatch.plans.engagement import (
    recent_contacts,
    rep_chat_summary,
    rep_meeting_counts,
)
from stallwatch.plans.masters import coverage_master, purchase_labels, rep_master
from stallwatch.plans.metrics import pattern_distribution, run_metrics
from stallwatch.plans.opportunities import (
    doctors_at_other,
    doctors_at_purchased,
    opportunity_pattern,
    suggested_hospitals,
)
from stallwatch.plans.priority import (
    new_buyer_cohort,
    priority_list,
    rep_engagement,
    stalled_reps,
)
from stallwatch.plans.publication import report_publication
from stallwatch.plans.what_if import (
    priority_list_backfill,
    priority_list_changes,
    threshold_sensitivity,
)
from stallwatch.sketches.audiences import (
    approx_active_doctor_rollup,
    approx_rep_audience,
)
from stallwatch.sketches.senders import approx_chat_gap_quantiles, approx_heavy_senders
from stallwatch.upkeep.contact_log import contact_log_append
from stallwatch.upkeep.coverage import coverage_incremental_merge
from stallwatch.upkeep.registry import rep_office_history, rep_registry_upsert

# Each job takes a SparkSession and a folder of Parquet tables, and returns a DataFrame.
BATCH_JOBS = {
    "daily_followup_run": daily_followup_run,
    "active_doctors": active_doctors,
    "doctor_enrichment": doctor_enrichment,
    "meeting_date_writeback": meeting_date_writeback,
    "recent_contacts": recent_contacts,
    "rep_meeting_counts": rep_meeting_counts,
    "rep_chat_summary": rep_chat_summary,
    "rep_master": rep_master,
    "coverage_master": coverage_master,
    "purchase_labels": purchase_labels,
    "run_metrics": run_metrics,
    "pattern_distribution": pattern_distribution,
    "doctors_at_purchased": doctors_at_purchased,
    "doctors_at_other": doctors_at_other,
    "opportunity_pattern": opportunity_pattern,
    "suggested_hospitals": suggested_hospitals,
    "new_buyer_cohort": new_buyer_cohort,
    "rep_engagement": rep_engagement,
    "stalled_reps": stalled_reps,
    "priority_list": priority_list,
    "priority_list_backfill": priority_list_backfill,
    "priority_list_changes": priority_list_changes,
    "threshold_sensitivity": threshold_sensitivity,
    "repeated_contracts": repeated_contracts,
    "hidden_stalled_requests": hidden_stalled_requests,
    "reader_order_conflicts": reader_order_conflicts,
    "purchase_exclusion_reasons": purchase_exclusion_reasons,
    "time_text_audit": time_text_audit,
    "id_integrity_audit": id_integrity_audit,
    "meeting_code_distribution": meeting_code_distribution,
    "hospital_directory": hospital_directory,
    "test_account_audit": hospitals_with_test_accounts,
    "rep_chat_sessions": rep_chat_sessions,
    "rolling_active_doctors": rolling_active_doctors,
    "contact_window_violations": contact_window_violations,
    "contact_outcomes": contact_outcomes,
    "suggestion_uptake": suggestion_uptake,
    "contact_cooldown_replay": contact_cooldown_replay,
    "rep_doctor_reach": rep_doctor_reach,
    "prefecture_coverage_rollup": prefecture_coverage_rollup,
    "untapped_hospitals": untapped_hospitals,
    "time_to_first_meeting": time_to_first_meeting,
    "meeting_plan_attribution": meeting_plan_attribution,
    "answer_rate_by_doctor_recency": answer_rate_by_doctor_recency,
    "onboarding_milestones": onboarding_milestones,
    "meeting_stall_spells": meeting_stall_spells,
    "hospital_response_times": hospital_response_times,
    "contact_trial_effect": contact_trial_effect,
    "report_publication": report_publication,
    "plan_retention_cohorts": plan_retention_cohorts,
    "plan_survival_curve": plan_survival_curve,
    "running_contracts_daily": running_contracts_daily,
    "ranked_candidates_export": ranked_candidates_export,
    "upsell_top_hospitals": upsell_top_hospitals,
    "suggestions_by_active_doctors": suggestions_by_active_doctors,
    "suggestion_allocation": suggestion_allocation,
    "contact_log_append": contact_log_append,
    "coverage_incremental_merge": coverage_incremental_merge,
    "rep_registry_upsert": rep_registry_upsert,
    "rep_office_history": rep_office_history,
    "doctor_influence_rank": doctor_influence_rank,
    "territory_components": territory_components,
    "territory_communities": territory_communities,
    "similar_territories": similar_territories,
    "approx_rep_audience": approx_rep_audience,
    "approx_active_doctor_rollup": approx_active_doctor_rollup,
    "approx_chat_gap_quantiles": approx_chat_gap_quantiles,
    "approx_heavy_senders": approx_heavy_senders,
    "cancellation_risk_model": cancellation_risk_model,
    "hospital_recommender": hospital_recommender,
    "meeting_response_model": meeting_response_model,
    "rep_segments": rep_segments,
    "contact_uplift_model": contact_uplift_model,
}
