"""DuckDB reference queries for the jobs in `usage`."""

from myolake.plans.shared_sql import AS_OF, DATED_SIGNALS, UNSET_CLOCK

LAPSED_CUSTOMERS = f"""
WITH counted AS (FROM emg_signals WHERE signal_time > {UNSET_CLOCK} AND signal_time < {AS_OF})
SELECT id AS user_id, name, email, phone,
    CASE WHEN max(signal_time) IS NULL THEN 'never' ELSE 'lapsed' END AS status,
    max(signal_time) AS last_signal_time,
    ({AS_OF}::DATE - last_signal_time::DATE)::INT AS days_silent,
    count(DISTINCT signal_time::DATE)::INT AS active_days
FROM crm_customers LEFT JOIN counted ON counted.user_id = id
GROUP BY id, name, email, phone
HAVING last_signal_time IS NULL OR last_signal_time < {AS_OF} - INTERVAL 14 DAY
"""

SEGMENT_TOTALS = """
SELECT grouping(country, age_band, prosthesis_type)::INT AS rolled_up,
    country, age_band, prosthesis_type, count(DISTINCT user_id) AS user_count,
    count(*) AS signal_count, coalesce(sum(signal_duration), 0)::BIGINT AS total_duration,
    avg(signal_amplitude) AS avg_signal_amplitude
FROM emg_signals
JOIN (SELECT *, (floor(age / 10) * 10)::INT AS age_band FROM crm_customers) ON user_id = id
GROUP BY CUBE (country, age_band, prosthesis_type) HAVING count(*) > 0
"""

TOP_USERS = """
WITH candidates AS (
    SELECT user_id, country, count(*) AS signal_count,
        coalesce(sum(signal_duration), 0)::BIGINT AS total_duration
    FROM emg_signals JOIN crm_customers ON user_id = id GROUP BY ALL)
SELECT user_id, country,
    row_number() OVER (PARTITION BY country ORDER BY total_duration DESC, user_id)::INT
        AS usage_rank,
    signal_count, total_duration,
    total_duration / nullif(sum(total_duration) OVER (PARTITION BY country), 0) AS country_share
FROM candidates QUALIFY usage_rank <= 10
"""

ROLLING_WEEKS = """
WITH days AS (
    SELECT user_id, signal_time::DATE AS day, coalesce(sum(signal_duration), 0)::BIGINT AS seconds
    FROM emg_signals WHERE user_id IS NOT NULL AND signal_time IS NOT NULL GROUP BY ALL)
SELECT d.user_id, d.day AS signal_date, d.seconds AS day_duration,
    (sum(e.seconds) FILTER (d.day - e.day < 7))::BIGINT AS week_duration,
    (count(*) FILTER (d.day - e.day < 7))::INT AS week_active_days,
    coalesce(sum(e.seconds) FILTER (d.day - e.day >= 7), 0)::BIGINT AS previous_week_duration,
    week_duration / nullif(previous_week_duration, 0) AS week_ratio
FROM days d JOIN days e ON e.user_id = d.user_id AND d.day - e.day BETWEEN 0 AND 13
GROUP BY d.user_id, d.day, d.seconds
"""

STREAKS = f"""
WITH days AS (SELECT DISTINCT user_id, signal_date AS day FROM {DATED_SIGNALS}),
starts AS (FROM days d ANTI JOIN days e ON e.user_id = d.user_id AND e.day = d.day - 1),
runs AS (
    SELECT d.user_id, s.day AS first_day, max(d.day) AS last_day, count(*)::INT AS length
    FROM days d ASOF JOIN starts s ON d.user_id = s.user_id AND d.day >= s.day GROUP BY ALL)
SELECT user_id, sum(length)::INT AS active_days, count(*)::INT AS streak_count,
    max(length) AS longest_streak,
    first(first_day ORDER BY length DESC, first_day) AS longest_streak_start,
    coalesce(max(length) FILTER ({AS_OF}::DATE - 1 BETWEEN first_day AND last_day), 0)
        AS current_streak
FROM runs GROUP BY user_id
"""

WEEKLY_RETENTION = f"""
WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', signal_date)::DATE AS week FROM {DATED_SIGNALS}),
members AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks GROUP BY user_id)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_offset, cohort_size,
    count(*) AS active_users, count(*) / cohort_size AS retention
FROM weeks JOIN members USING (user_id) GROUP BY cohort_week, week_offset, cohort_size
"""

# Exact distinct counts. The sketches match up to about 16,000 users and are approximate above that.
ACTIVE_USERS = f"""
WITH days AS (SELECT signal_date, count(*) AS signal_count FROM {DATED_SIGNALS} GROUP BY ALL),
visits AS (SELECT DISTINCT user_id, signal_date AS day FROM {DATED_SIGNALS})
SELECT signal_date, signal_count,
    count(DISTINCT user_id) FILTER (day = signal_date) AS users_1d,
    count(DISTINCT user_id) FILTER (day > signal_date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d
FROM days JOIN visits ON day BETWEEN signal_date - 27 AND signal_date GROUP BY ALL
"""
