"""DuckDB reference queries for the jobs in `reports`."""

from myolake.plans.shared_sql import (
    AS_OF_TEXT,
    LATEST_CORRECTION_ORDER,
    LATEST_METRICS,
    LIVE_CUSTOMERS,
    SESSIONIZED_SIGNALS,
    fresh_reports,
    label_list,
    strip_whitespace,
)

_DISPLAY_TIME_FORMAT = "'%b %-d, %Y, %I:%M %p'"


def _format_duration(seconds: str) -> str:
    centiseconds = f"(round(TRY_CAST({seconds} AS DECIMAL(38,9)), 2) * 100)::HUGEINT"
    return f"""CASE WHEN {seconds} >= 0 AND isfinite({seconds}) THEN concat(
        CASE WHEN {centiseconds} >= 360000 THEN {centiseconds} // 360000 || 'h ' END,
        CASE WHEN {centiseconds} >= 6000 THEN {centiseconds} // 6000 % 60 || 'm ' END,
        {centiseconds} // 100 % 60,
        rtrim('.' || lpad(({centiseconds} % 100)::VARCHAR, 2, '0'), '.0'), 's') END"""


SINGLE_USER_REPORT = f"FROM {fresh_reports('(SELECT 7::BIGINT AS user_id)')}"

EXPORTED_REPORTS = (
    f"FROM {fresh_reports('(SELECT DISTINCT user_id FROM daily_reports)')}"
)

CURRENT_METRICS = f"FROM {LATEST_METRICS}"

REPORTS_FROM_SIGNALS = f"""
WITH last_day AS (
    FROM {SESSIONIZED_SIGNALS} QUALIFY report_date = max(report_date) OVER (PARTITION BY user_id))
SELECT id AS user_id, coalesce(name, '') AS username, coalesce(email, '') AS email,
    count(DISTINCT session_no) AS total_sessions, count(signal_time) AS total_signals,
    coalesce(sum(signal_duration), 0)::DOUBLE AS total_usage_time,
    total_usage_time / greatest(total_sessions, 1) AS average_session_time,
    {label_list("list(muscle_group)")} AS muscle_groups,
    coalesce(max(report_date)::VARCHAR, {AS_OF_TEXT}) AS last_activity,
    total_signals > 0 AS has_data
FROM {LIVE_CUSTOMERS} LEFT JOIN last_day ON last_day.user_id = id
GROUP BY id, name, email
"""

DISPLAY_TEXTS = f"""
SELECT user_id, {_format_duration("total_usage_time")} AS usage_time_text,
    {_format_duration("average_session_time")} AS session_time_text,
    round(TRY_CAST(average_accuracy * 100 AS DECIMAL(38,9)), 1) || '%' AS accuracy_text,
    strftime(last_activity::TIMESTAMP, {_DISPLAY_TIME_FORMAT}) AS last_activity_text,
    strftime(source_created_at, {_DISPLAY_TIME_FORMAT}) AS created_text
FROM {LATEST_METRICS}
"""

MUSCLE_ITEMS = f"""
SELECT user_id, (generate_subscripts(items, 1) - 1)::INT AS item_no,
    {strip_whitespace("unnest(items)")} AS muscle
FROM (SELECT user_id, string_split(muscle_groups, ',') AS items FROM {LATEST_METRICS})
"""

MONTHLY_TOTALS = f"""
WITH days AS (
    FROM daily_reports
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id, report_date ORDER BY {LATEST_CORRECTION_ORDER}))
SELECT user_id, date_trunc('month', report_date)::DATE AS month_start,
    count(*)::INT AS days_reported, sum(session_count)::BIGINT AS total_sessions,
    sum(total_signals)::BIGINT AS total_signals,
    sum(avg_duration * session_count) AS total_usage_time,
    total_usage_time / nullif(total_sessions, 0) AS average_session_time,
    sum(avg_accuracy * total_signals)
        / nullif(sum(total_signals) FILTER (avg_accuracy IS NOT NULL), 0) AS average_accuracy
FROM days GROUP BY user_id, month_start
"""
