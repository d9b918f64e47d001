"""DuckDB reference queries for the jobs in `days`."""

from myolake.plans.shared_sql import AS_OF, SESSIONIZED_SIGNALS, label_list

_METRICS = f"""user_id, report_date, count(*) AS total_signals,
    coalesce(sum(signal_duration), 0)::DOUBLE / max(session_no) AS avg_duration,
    {label_list("list(muscle_group)")} AS muscle_groups,
    max(session_no)::BIGINT AS session_count"""

NUMBERED_SESSIONS = f"""
SELECT user_id, min(signal_time) AS session_start, max(signal_time) AS session_end,
    count(*) AS signal_count, coalesce(sum(signal_duration), 0)::BIGINT AS total_duration,
    session_no::INT AS session_no
FROM {SESSIONIZED_SIGNALS} GROUP BY user_id, report_date, session_no
"""

SESSIONS = f"SELECT * EXCLUDE (session_no) FROM ({NUMBERED_SESSIONS})"

DAILY_METRICS = (
    f"SELECT {_METRICS} FROM {SESSIONIZED_SIGNALS} GROUP BY user_id, report_date"
)

DAILY_ROLLUP = f"""
SELECT *, NULL::DOUBLE AS avg_accuracy, {AS_OF} AS created_at FROM ({DAILY_METRICS})
"""

MERGED_DAYS = f"""
SELECT {_METRICS},
    CASE WHEN max(loaded_at) < {AS_OF} - INTERVAL 7 DAY THEN 'kept'
        WHEN min(loaded_at) < {AS_OF} - INTERVAL 7 DAY THEN 'updated'
        ELSE 'inserted' END AS merge_action
FROM {SESSIONIZED_SIGNALS} GROUP BY user_id, report_date
"""
