"""DuckDB reference queries for the jobs in `marts`."""

from myolake.plans.loads_sql import LOADED_CUSTOMERS, LOADED_SIGNALS
from myolake.plans.shared_sql import AS_OF, LIVE_CUSTOMERS, label_list

_STATISTICS = """count(signal_time) AS total_signals,
    coalesce(avg(signal_duration), 0) AS avg_signal_duration_sec,
    coalesce(avg(signal_amplitude), 0) AS avg_signal_amplitude,
    coalesce(max(signal_frequency), 0) AS max_frequency,
    max(signal_time) AS last_signal_time"""

REFRESHED_STATISTICS = f"""
SELECT c.id AS user_id, {_STATISTICS},
    count(*) FILTER (loaded_at >= {AS_OF} - INTERVAL 1 DAY) AS new_rows
FROM crm_customers c LEFT JOIN emg_signals s ON coalesce(s.user_id, 0) = c.id
GROUP BY c.id
"""

# DuckDB writes JSON Unicode escapes with uppercase hex digits; lowercase them to match the mart.
_QUOTED_MUSCLE = r"""array_to_string(list_transform(
    regexp_extract_all(to_json(muscle)::VARCHAR, '\\u.{4}|\\.|[^\\]+'),
    lambda piece: if(starts_with(piece, '\u'), lower(piece), piece)), '')"""

ACTIVITY_MART = f"""
WITH muscles AS (
    SELECT coalesce(user_id, 0) AS id, coalesce(muscle_group, 'null') AS muscle, count(*) AS n
    FROM emg_signals GROUP BY ALL),
histograms AS (
    SELECT id, string_agg({_QUOTED_MUSCLE} || ': ' || n, ', ' ORDER BY muscle) AS entries
    FROM muscles GROUP BY id)
SELECT user_id, coalesce(name, '') AS name, coalesce(trunc(age), 0)::INT AS age,
    coalesce(gender, '') AS gender, coalesce(email, '') AS email, coalesce(country, '') AS country,
    total_signals::INT AS total_signals,
    avg_signal_duration_sec::FLOAT AS avg_signal_duration_sec,
    avg_signal_amplitude::FLOAT AS avg_signal_amplitude,
    max_frequency::INT AS max_frequency, last_signal_time,
    '{{' || coalesce(entries, '"unknown": 0') || '}}' AS muscle_usage_count
FROM crm_customers LEFT JOIN histograms USING (id) JOIN ({REFRESHED_STATISTICS}) ON user_id = id
"""

MART_WITH_LANDED_FILES = f"""
WITH customers AS (
    SELECT *, false AS is_new FROM crm_customers
    UNION ALL
    SELECT *, true FROM ({LOADED_CUSTOMERS}) ANTI JOIN crm_customers USING (id)),
signals AS (SELECT * EXCLUDE (loaded_at) FROM emg_signals UNION ALL ({LOADED_SIGNALS}))
SELECT c.id AS user_id, coalesce(name, '') AS name, coalesce(country, '') AS country, is_new,
    {_STATISTICS}
FROM customers c LEFT JOIN signals s ON coalesce(s.user_id, 0) = c.id
GROUP BY ALL
"""

USER_SUMMARY = f"""
SELECT user_id, name, age, gender, email, country, count(*) AS total_signals,
    avg(signal_duration) AS avg_signal_duration_sec, avg(signal_amplitude) AS avg_signal_amplitude,
    max(signal_frequency) AS max_frequency, max(signal_time) AS last_signal_time,
    {label_list("list(muscle_group)")} AS unique_muscles_used,
    count(muscle_group) AS muscle_usage_count
FROM emg_signals JOIN {LIVE_CUSTOMERS} ON user_id = id
GROUP BY user_id, name, age, gender, email, country
"""
