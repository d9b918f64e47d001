"""DuckDB reference queries for the jobs in `monitors`."""

from myolake.plans.shared_sql import AS_OF, LIVE_CUSTOMERS, UNSET_CLOCK

HOURLY_ACTIVITY = """
SELECT date_trunc('hour', signal_time) AS hour_start, prosthesis_type, count(*) AS signal_count,
    count(DISTINCT user_id) AS user_count, avg(signal_amplitude) AS avg_signal_amplitude,
    max(signal_frequency) AS max_frequency
FROM emg_signals WHERE signal_time IS NOT NULL GROUP BY ALL
"""

COUNTRY_USAGE = f"""
SELECT country, count(DISTINCT id) AS customer_count, count(DISTINCT user_id) AS active_customers,
    count(user_id) AS signal_count, coalesce(sum(signal_duration), 0)::BIGINT AS total_duration
FROM {LIVE_CUSTOMERS} LEFT JOIN emg_signals ON user_id = id GROUP BY country
"""

INACTIVITY_ALERTS = f"""
WITH pauses AS (
    SELECT user_id, signal_time AS silent_from,
        lead(signal_time) OVER (PARTITION BY user_id ORDER BY signal_time) AS resumed_at,
        epoch_us(coalesce(resumed_at, {AS_OF})) - epoch_us(silent_from) AS length
    FROM emg_signals
    WHERE user_id IS NOT NULL AND signal_time > {UNSET_CLOCK} AND signal_time < {AS_OF})
SELECT user_id, silent_from, resumed_at, length // 1000000 AS silent_seconds
FROM pauses WHERE length > 72 * 3600e6
"""
