"""DuckDB SQL fragments shared by the reference queries that define the jobs' expected results.

All SQL in this package is written for clarity, not for scale. It assumes a UTC session, the
input tables registered as views of the same name, and the jobs' default settings.
"""

from myolake.plans import DEFAULT_AS_OF

AS_OF = f"TIMESTAMPTZ '{DEFAULT_AS_OF}'"
AS_OF_TEXT = f"'{DEFAULT_AS_OF:%Y-%m-%dT%H:%M:%S}'"
UNSET_CLOCK = "TIMESTAMPTZ '1970-01-01 00:00:00+00'"
ATTRIBUTES = "name, email, age, gender, country, address, phone"
PLAIN_DECIMAL = r"-?[0-9]+(\.[0-9]+)?"


def strip_whitespace(expr: str) -> str:
    """Return SQL that strips leading and trailing ASCII whitespace from `expr`."""
    return rf"regexp_replace({expr}, '^[\t-\r ]+|[\t-\r ]+$', '', 'g')"


def cast_if(expr: str, pattern: str, dtype: str) -> str:
    """Return SQL that casts `expr` to `dtype`, or null on a pattern mismatch or a failed cast."""
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS {dtype}) END"


def json_object(expr: str) -> str:
    """Return SQL that parses `expr` as a JSON object, or null if it is not one."""
    return f"CASE WHEN json_type(TRY_CAST({expr} AS JSON)) = 'OBJECT' THEN {expr}::JSON END"


def json_text(document: str, key: str) -> str:
    """Return SQL that extracts the JSON string at `key`, or null if it is not a string."""
    return f"CASE WHEN json_type({document}, '$.{key}') = 'VARCHAR' THEN {document}->>'$.{key}' END"


def json_integer(document: str, key: str) -> str:
    """Return SQL that extracts the JSON integer at `key`, or null if it is not a valid BIGINT."""
    return f"""CASE WHEN json_type({document}, '$.{key}') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST({document}->>'$.{key}' AS BIGINT) END"""


def label_list(labels: str) -> str:
    """Return SQL that joins a list's distinct non-null items with commas, in code point order."""
    return f"coalesce(array_to_string(list_sort(list_distinct({labels})), ','), '')"


def fresh_reports(users: str) -> str:
    """Return a subquery that appends newly computed report columns to `users` by `user_id`."""
    return f"""(
    SELECT u.*, coalesce(c.name, '') AS username, coalesce(c.email, '') AS email,
        coalesce(total_sessions, 0) AS total_sessions,
        coalesce(total_signals, 0) AS total_signals,
        coalesce(total_usage_time, 0) AS total_usage_time,
        coalesce(average_session_time, 0) AS average_session_time,
        coalesce(muscle_groups, '') AS muscle_groups,
        coalesce(average_accuracy, 0) AS average_accuracy,
        coalesce(last_activity, {AS_OF_TEXT}) AS last_activity,
        {AS_OF_TEXT} AS report_generated_at,
        f.user_id IS NOT NULL AS has_data,
        CASE WHEN f.user_id IS NULL THEN 'Данные отчёта пока отсутствуют' END AS message
    FROM {users} u
    LEFT JOIN {LATEST_METRICS} f ON f.user_id = u.user_id
    LEFT JOIN {LIVE_CUSTOMERS} c ON c.id = u.user_id)"""


CURRENT_VERSIONS = """(
    FROM customer_versions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, updated_at DESC) = 1)"""

LIVE_CUSTOMERS = f"(FROM {CURRENT_VERSIONS} WHERE is_deleted <> 1)"

LATEST_CORRECTION_ORDER = """created_at DESC, total_signals DESC, avg_duration DESC,
    muscle_groups DESC, session_count DESC, avg_accuracy DESC NULLS LAST"""

LATEST_METRICS = f"""(
    SELECT user_id, session_count AS total_sessions, total_signals,
        avg_duration * session_count AS total_usage_time, avg_duration AS average_session_time,
        muscle_groups, coalesce(avg_accuracy, 0) AS average_accuracy,
        report_date::VARCHAR AS last_activity, created_at AS source_created_at
    FROM daily_reports
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id ORDER BY report_date DESC, {LATEST_CORRECTION_ORDER}))"""

SESSIONIZED_SIGNALS = """(
    SELECT *, sum(opens) OVER (PARTITION BY user_id, report_date ORDER BY signal_time) AS session_no
    FROM (
        SELECT *, signal_time::DATE AS report_date,
            CASE WHEN signal_time - INTERVAL 30 MINUTE <= lag(signal_time) OVER (
                PARTITION BY user_id, signal_time::DATE ORDER BY signal_time)
            THEN 0 ELSE 1 END AS opens
        FROM emg_signals WHERE user_id IS NOT NULL AND signal_time IS NOT NULL))"""

DATED_SIGNALS = f"""(
    SELECT *, signal_time::DATE AS signal_date
    FROM emg_signals WHERE user_id IS NOT NULL AND signal_time <> {UNSET_CLOCK})"""
