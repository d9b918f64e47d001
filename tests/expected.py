"""Reference SQL for each job's expected result, and the source tables of each streaming job."""

from myolake.plans import (
    access,
    access_sql,
    audits,
    audits_sql,
    bucket,
    bucket_sql,
    changes,
    changes_sql,
    customers,
    customers_sql,
    days,
    days_sql,
    live,
    live_sql,
    loads,
    loads_sql,
    marts,
    marts_sql,
    monitors,
    monitors_sql,
    reports,
    reports_sql,
    signals,
    signals_sql,
    usage,
    usage_sql,
)

EXPECTED = {
    marts.activity_mart_nightly: marts_sql.ACTIVITY_MART,
    marts.incremental_mart_refresh: marts_sql.REFRESHED_STATISTICS,
    marts.files_to_mart: marts_sql.MART_WITH_LANDED_FILES,
    marts.user_summary_backfill: marts_sql.USER_SUMMARY,
    marts.maintain_user_summary: marts_sql.USER_SUMMARY,
    live.feeds_to_summary_stream: live_sql.SUMMARY_AFTER_FEEDS,
    loads.load_customers_csv: loads_sql.LOADED_CUSTOMERS,
    loads.customer_csv_violations: loads_sql.CUSTOMER_RULE_VIOLATIONS,
    loads.load_telemetry_csv: loads_sql.LOADED_SIGNALS,
    loads.refused_csv_files: loads_sql.REJECTED_FILES,
    loads.coerce_telemetry_lines: loads_sql.COERCED_LINES,
    loads.ingest_signal_files_stream: loads_sql.INGEST_RECEIPTS,
    loads.dedupe_signals_stream: loads_sql.DISTINCT_SIGNALS,
    loads.cluster_signals_by_user: loads_sql.ALL_SIGNALS,
    loads.csv_handoff_roundtrip: loads_sql.HANDOFF_CUSTOMERS,
    changes.consume_customer_messages: changes_sql.CONSUMED_VERSIONS,
    changes.maintain_customer_dim: changes_sql.DIMENSION_AFTER_MESSAGES,
    changes.envelopes_to_dimension_stream: changes_sql.LIVE_CUSTOMERS_AFTER_ENVELOPES,
    changes.enrich_signals_stream: changes_sql.ENRICHED_SIGNALS,
    changes.customer_order_totals: changes_sql.ORDER_TOTALS,
    customers.compact_customer_dim: customers_sql.COMPACTED_CUSTOMERS,
    customers.customer_history: customers_sql.CUSTOMER_HISTORY,
    customers.signals_with_customer_as_of: customers_sql.SIGNALS_WITH_EFFECTIVE_VERSION,
    customers.link_duplicate_customers: customers_sql.CONTACT_GROUPS,
    customers.erase_deleted_customers: customers_sql.ERASURE_RECEIPT,
    days.usage_sessions: days_sql.NUMBERED_SESSIONS,
    days.daily_rollup: days_sql.DAILY_ROLLUP,
    days.merge_late_signals_daily: days_sql.MERGED_DAYS,
    days.usage_sessions_stream: days_sql.SESSIONS,
    days.daily_rollup_stream: days_sql.DAILY_METRICS,
    reports.single_user_report: reports_sql.SINGLE_USER_REPORT,
    reports.export_reports_json: reports_sql.EXPORTED_REPORTS,
    reports.signals_to_reports: reports_sql.REPORTS_FROM_SIGNALS,
    reports.current_reports_stream: reports_sql.CURRENT_METRICS,
    reports.report_display: reports_sql.DISPLAY_TEXTS,
    reports.explode_report_muscles: reports_sql.MUSCLE_ITEMS,
    reports.monthly_usage_reports: reports_sql.MONTHLY_TOTALS,
    bucket.serve_user_reports: bucket_sql.SERVED_REPORTS,
    bucket.publish_reports: bucket_sql.REPORT_LINKS,
    bucket.refresh_published_reports: bucket_sql.REFRESHED_REPORTS,
    bucket.report_bucket_upkeep: bucket_sql.BUCKET_AFTER_MAINTENANCE,
    bucket.reports_to_refresh: bucket_sql.DUE_REPORTS,
    bucket.unpublished_users: bucket_sql.PUBLISHING_BACKLOG,
    bucket.list_published_reports: bucket_sql.PUBLISHED_REPORTS,
    bucket.read_stored_reports: bucket_sql.TYPED_REPORTS,
    bucket.outdated_stored_reports: bucket_sql.REPORT_FINDINGS,
    bucket.request_outcomes_daily: bucket_sql.REQUEST_OUTCOMES,
    access.normalize_principals: access_sql.PRINCIPALS,
    access.entitled_reports: access_sql.ENTITLED_REPORTS,
    access.account_link_conflicts: access_sql.LINK_CONFLICTS,
    access.request_sign_in_audit_stream: access_sql.AUDITED_REQUESTS,
    audits.table_constraint_audit: audits_sql.CONSTRAINT_VIOLATIONS,
    audits.crm_dimension_reconcile: audits_sql.DIMENSION_DRIFT,
    audits.orphan_signal_users: audits_sql.ORPHAN_USERS,
    audits.late_arrival_profile: audits_sql.ARRIVAL_DELAYS,
    audits.change_feed_health: audits_sql.CHANGE_ARRIVALS,
    audits.daily_feed_reconcile: audits_sql.DAILY_FEED_AGREEMENT,
    audits.signal_label_variants: audits_sql.LABEL_VARIANTS,
    audits.approx_heavy_users: audits_sql.HOT_KEY_USERS,
    usage.lapsed_customers: usage_sql.LAPSED_CUSTOMERS,
    usage.usage_by_segment: usage_sql.SEGMENT_TOTALS,
    usage.top_users_by_country: usage_sql.TOP_USERS,
    usage.rolling_weekly_usage: usage_sql.ROLLING_WEEKS,
    usage.usage_streaks: usage_sql.STREAKS,
    usage.retention_cohorts: usage_sql.WEEKLY_RETENTION,
    usage.approx_active_users: usage_sql.ACTIVE_USERS,
    signals.muscle_sequence: signals_sql.NUMBERED_ACTIVATIONS,
    signals.muscle_balance: signals_sql.MUSCLE_SHARES,
    signals.muscle_transitions: signals_sql.MUSCLE_TRANSITIONS,
    signals.frequent_muscle_sets: signals_sql.FREQUENT_MUSCLE_SETS,
    signals.amplitude_drift: signals_sql.AMPLITUDE_TRENDS,
    signals.amplitude_outliers: signals_sql.OUTLYING_SIGNALS,
    signals.approx_signal_quantiles: signals_sql.AMPLITUDE_PERCENTILES,
    signals.robust_amplitude_baseline: signals_sql.CLIPPED_BASELINES,
    signals.device_clock_faults: signals_sql.CLOCK_FAULTS,
    monitors.hourly_activity_stream: monitors_sql.HOURLY_ACTIVITY,
    monitors.country_usage_two_streams: monitors_sql.COUNTRY_USAGE,
    monitors.device_silence_stream: monitors_sql.INACTIVITY_ALERTS,
}

STREAMED_TABLES = {
    marts.maintain_user_summary: ["emg_signals"],
    loads.ingest_signal_files_stream: ["signal_csv_lines"],
    loads.dedupe_signals_stream: ["emg_signals"],
    changes.consume_customer_messages: ["customer_messages"],
    changes.maintain_customer_dim: ["customer_messages"],
    changes.envelopes_to_dimension_stream: ["change_envelopes"],
    changes.enrich_signals_stream: ["emg_signals"],
    days.usage_sessions_stream: ["emg_signals"],
    days.daily_rollup_stream: ["emg_signals"],
    reports.current_reports_stream: ["daily_reports"],
    monitors.hourly_activity_stream: ["emg_signals"],
    monitors.country_usage_two_streams: ["emg_signals", "customer_versions"],
    monitors.device_silence_stream: ["emg_signals"],
    access.request_sign_in_audit_stream: ["report_requests", "identity_claims"],
    live.feeds_to_summary_stream: [
        "signal_csv_lines",
        "customer_messages",
        "emg_signals",
    ],
}
