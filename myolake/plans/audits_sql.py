"""DuckDB reference queries for the jobs in `audits`."""

from myolake.plans.shared_sql import CURRENT_VERSIONS, UNSET_CLOCK, strip_whitespace
from myolake.schemas import CUSTOMER_ATTRIBUTES, INPUT_TABLES


def _rule_query(table: str, rule: str, violation_predicate: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{rule}' AS rule_name, count(*) AS rows_checked,
        count(*) FILTER (broken) AS violations
    FROM (SELECT {violation_predicate} AS broken FROM {table})"""


def _null_and_range_rules(table: str, *unsigned_columns: str) -> list[str]:
    has_null = " OR ".join(f"{name} IS NULL" for name in INPUT_TABLES[table].names)
    out_of_range = " OR ".join(
        f"{name} NOT BETWEEN 0 AND 4294967295" for name in unsigned_columns
    )
    return [
        _rule_query(table, "not_null", has_null),
        _rule_query(table, "unsigned", out_of_range),
    ]


_TOO_LONG = """length(name) > 100 OR length(email) > 100 OR length(country) > 100
    OR length(gender) > 10 OR length(address) > 255 OR length(phone) > 25"""

CONSTRAINT_VIOLATIONS = " UNION ALL ".join(
    [
        _rule_query(
            "crm_customers", "key", "id IS NULL OR count(*) OVER (PARTITION BY id) > 1"
        ),
        _rule_query("crm_customers", "length", _TOO_LONG),
        *_null_and_range_rules("customer_versions", "id"),
        *_null_and_range_rules(
            "emg_signals", "user_id", "signal_frequency", "signal_duration"
        ),
        *_null_and_range_rules(
            "daily_reports", "user_id", "total_signals", "session_count"
        ),
    ]
)

_DIFFERENCES = ", ".join(
    f"CASE WHEN c.{name} IS DISTINCT FROM v.{name} THEN '{name}' END"
    for name in CUSTOMER_ATTRIBUTES
)

DIMENSION_DRIFT = f"""
WITH dimension AS {CURRENT_VERSIONS}
SELECT id, 'missing' AS finding, NULL::VARCHAR AS differing_columns
FROM crm_customers ANTI JOIN dimension USING (id)
UNION ALL
SELECT id, 'wrongly_deleted', NULL FROM crm_customers JOIN dimension USING (id) WHERE is_deleted = 1
UNION ALL
SELECT id, 'extra', NULL FROM dimension ANTI JOIN crm_customers USING (id) WHERE is_deleted <> 1
UNION ALL
SELECT id, 'different', concat_ws(',', {_DIFFERENCES}) AS differences
FROM crm_customers c JOIN dimension v USING (id) WHERE is_deleted <> 1 AND differences <> ''
"""

ORPHAN_USERS = f"""
SELECT user_id, c.id IS NOT NULL AS in_crm,
    CASE WHEN v.id IS NULL THEN 'absent' WHEN is_deleted = 1 THEN 'deleted' ELSE 'live' END
        AS dimension_state,
    count(*) AS signal_count, min(signal_time) AS first_signal_time,
    max(signal_time) AS last_signal_time
FROM emg_signals
LEFT JOIN crm_customers c ON c.id = user_id
LEFT JOIN {CURRENT_VERSIONS} v ON v.id = user_id
WHERE user_id IS NOT NULL AND NOT (in_crm AND dimension_state = 'live')
GROUP BY ALL
"""

ARRIVAL_DELAYS = f"""
WITH classed AS (
    SELECT *, loaded_at::DATE AS load_date,
        CASE WHEN signal_time IS NULL OR signal_time = {UNSET_CLOCK} THEN 'untimed'
            WHEN loaded_at < signal_time THEN 'ahead'
            WHEN loaded_at <= signal_time + INTERVAL 1 HOUR THEN 'hour'
            WHEN loaded_at <= signal_time + INTERVAL 1 DAY THEN 'day'
            WHEN loaded_at <= signal_time + INTERVAL 7 DAY THEN 'week'
            ELSE 'older' END AS delay_class
    FROM emg_signals)
SELECT load_date, delay_class, count(*) AS signal_count,
    count(DISTINCT (user_id, signal_time::DATE)) FILTER (
        user_id IS NOT NULL AND delay_class <> 'untimed' AND signal_time::DATE < load_date)
    AS reopened_user_days
FROM classed GROUP BY ALL
"""

CHANGE_ARRIVALS = """
WITH judged AS (
    SELECT updated_at::DATE AS arrival_date,
        row_number() OVER (PARTITION BY id, seq ORDER BY updated_at) > 1 AS again,
        EXISTS (
            FROM customer_versions e
            WHERE e.id = v.id AND e.updated_at < v.updated_at AND e.seq > v.seq) AS late
    FROM customer_versions v)
SELECT arrival_date, count(*) AS versions, count(*) FILTER (NOT again AND NOT late) AS in_order,
    count(*) FILTER (NOT again AND late) AS overtaken, count(*) FILTER (again) AS resent
FROM judged GROUP BY arrival_date
"""

DAILY_FEED_AGREEMENT = """
WITH feed AS (
    SELECT user_id, report_date,
        first(total_signals ORDER BY created_at DESC, total_signals DESC) AS reported
    FROM daily_reports GROUP BY ALL),
signals AS (
    SELECT user_id, signal_time::DATE AS report_date, count(*) AS measured
    FROM emg_signals WHERE user_id IS NOT NULL AND signal_time IS NOT NULL GROUP BY ALL)
SELECT report_date, count(*) FILTER (reported = measured) AS users_agreeing,
    count(*) FILTER (reported <> measured) AS users_differing,
    count(*) FILTER (measured IS NULL) AS users_only_in_feed,
    count(*) FILTER (reported IS NULL) AS users_only_in_signals,
    coalesce(sum(reported), 0)::BIGINT AS reported_signals,
    coalesce(sum(measured), 0)::BIGINT AS stored_signals
FROM feed FULL JOIN signals USING (user_id, report_date) GROUP BY report_date
"""

HOT_KEY_USERS = """
SELECT user_id, count(*) AS estimated_signals, (sum(count(*)) OVER ())::BIGINT AS all_signals
FROM emg_signals WHERE user_id IS NOT NULL GROUP BY user_id
QUALIFY 500 * estimated_signals >= all_signals
"""

LABEL_VARIANTS = f"""
SELECT *, first(label) OVER (
    PARTITION BY label_kind, strip_accents(lower({strip_whitespace("label")}))
    ORDER BY signal_count DESC, label) AS usual_label
FROM (
    SELECT 'muscle_group' AS label_kind, muscle_group AS label, count(*) AS signal_count
    FROM emg_signals GROUP BY muscle_group
    UNION ALL
    SELECT 'prosthesis_type', prosthesis_type, count(*) FROM emg_signals GROUP BY prosthesis_type)
QUALIFY label <> usual_label
"""
