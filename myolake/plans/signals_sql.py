"""DuckDB reference queries for the jobs in `signals`."""

from myolake.plans.shared_sql import DATED_SIGNALS, SESSIONIZED_SIGNALS, UNSET_CLOCK

NUMBERED_ACTIVATIONS = """
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY signal_time NULLS FIRST, muscle_group)
        AS item_no,
    signal_time, muscle_group, count(*) OVER (PARTITION BY user_id) AS list_length
FROM emg_signals WHERE user_id IS NOT NULL AND muscle_group IS NOT NULL
"""

MUSCLE_SHARES = """
WITH counts AS (
    SELECT user_id, prosthesis_type, muscle_group, count(*) AS signal_count FROM emg_signals
    WHERE user_id IS NOT NULL AND prosthesis_type IS NOT NULL AND muscle_group IS NOT NULL
    GROUP BY ALL)
SELECT *,
    signal_count / sum(signal_count) OVER (PARTITION BY user_id, prosthesis_type) AS user_share,
    sum(signal_count) OVER (PARTITION BY prosthesis_type, muscle_group)
        / sum(signal_count) OVER (PARTITION BY prosthesis_type) AS fleet_share,
    1 = row_number() OVER (
        PARTITION BY user_id, prosthesis_type ORDER BY signal_count DESC, muscle_group)
    AS is_dominant
FROM counts
"""

MUSCLE_TRANSITIONS = """
WITH steps AS (
    SELECT prosthesis_type, lag(muscle_group) OVER day AS from_muscle, muscle_group AS to_muscle,
        epoch_us(signal_time) - epoch_us(lag(signal_time) OVER day) AS gap
    FROM emg_signals
    WHERE user_id IS NOT NULL AND prosthesis_type IS NOT NULL AND muscle_group IS NOT NULL
    WINDOW day AS (
        PARTITION BY user_id, prosthesis_type, signal_time::DATE
        ORDER BY signal_time, muscle_group))
SELECT prosthesis_type, from_muscle, to_muscle, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY prosthesis_type, from_muscle) AS probability,
    avg(gap) / 1e6 AS avg_gap_seconds
FROM steps WHERE gap <= 1800e6 GROUP BY prosthesis_type, from_muscle, to_muscle
"""

FREQUENT_MUSCLE_SETS = f"""
WITH RECURSIVE baskets AS MATERIALIZED (
    SELECT list_distinct(list(muscle_group)) AS basket FROM {SESSIONIZED_SIGNALS}
    GROUP BY user_id, report_date, session_no),
uses AS MATERIALIZED (
    SELECT basket, unnest(basket) AS muscle, n, total
    FROM (SELECT basket, count(*) AS n, sum(count(*)) OVER () AS total FROM baskets GROUP BY 1)),
frequent(items, session_count, total) AS (
    SELECT [muscle], sum(n), total FROM uses GROUP BY muscle, total HAVING 100 * sum(n) >= total
    UNION ALL
    SELECT list_append(items, muscle), sum(n), u.total
    FROM frequent JOIN uses u ON list_has_all(basket, items) AND muscle > items[-1]
    GROUP BY items, muscle, u.total HAVING 100 * sum(n) >= u.total)
SELECT array_to_string(items, '|') AS muscles, len(items)::INT AS set_size,
    session_count::BIGINT AS session_count, session_count / total AS support
FROM frequent
"""

AMPLITUDE_TRENDS = f"""
SELECT user_id, muscle_group, count(*) AS signal_count, avg(signal_amplitude) AS mean_amplitude,
    regr_slope(signal_amplitude, epoch(signal_time)) * 86400 AS slope_per_day
FROM {DATED_SIGNALS} WHERE muscle_group IS NOT NULL AND signal_amplitude IS NOT NULL
GROUP BY ALL HAVING count(*) >= 20 AND count(DISTINCT signal_date) >= 2
"""

OUTLYING_SIGNALS = """
WITH centred AS (
    SELECT user_id, muscle_group, signal_time, signal_amplitude,
        quantile_disc(signal_amplitude, 0.5) OVER channel AS median_amplitude
    FROM emg_signals
    WHERE user_id IS NOT NULL AND muscle_group IS NOT NULL AND signal_amplitude IS NOT NULL
    WINDOW channel AS (PARTITION BY user_id, muscle_group)
    QUALIFY count(*) OVER channel >= 20)
SELECT *, quantile_disc(abs(signal_amplitude - median_amplitude), 0.5)
    OVER (PARTITION BY user_id, muscle_group) AS median_deviation
FROM centred
QUALIFY median_deviation > 0 AND abs(signal_amplitude - median_amplitude) > 6 * median_deviation
"""

AMPLITUDE_PERCENTILES = """
SELECT prosthesis_type, muscle_group, len(sorted) AS value_count,
    sorted[(5 * value_count + 99) // 100] AS p05, sorted[(50 * value_count + 99) // 100] AS p50,
    sorted[(95 * value_count + 99) // 100] AS p95, sorted[(99 * value_count + 99) // 100] AS p99
FROM (
    SELECT prosthesis_type, muscle_group, list_sort(list(signal_amplitude)) AS sorted
    FROM emg_signals WHERE signal_amplitude IS NOT NULL GROUP BY ALL)
"""

CLIPPED_BASELINES = """
WITH RECURSIVE passes(prosthesis_type, muscle_group, value_count, cents) AS (
    SELECT prosthesis_type, muscle_group, count(*), list((signal_amplitude * 100)::HUGEINT)
    FROM emg_signals
    WHERE prosthesis_type IS NOT NULL AND muscle_group IS NOT NULL AND signal_amplitude IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT prosthesis_type, muscle_group, value_count, list_filter(cents, lambda c:
        (c * n - total) * (c * n - total) <= 9 * (n * squares - total * total)) AS kept
    FROM (
        SELECT *, len(cents) AS n, list_sum(cents) AS total,
            list_sum([c * c FOR c IN cents]) AS squares
        FROM passes)
    WHERE len(kept) < n)
SELECT prosthesis_type, muscle_group, value_count, len(cents) AS kept_count,
    list_avg(cents) / 100 AS mean_amplitude, list_stddev_pop(cents) / 100 AS stddev_amplitude,
    (list_min(cents) / 100)::DECIMAL(5,2) AS min_kept,
    (list_max(cents) / 100)::DECIMAL(5,2) AS max_kept
FROM passes
QUALIFY kept_count = min(kept_count) OVER (PARTITION BY prosthesis_type, muscle_group)
"""

CLOCK_FAULTS = f"""
SELECT user_id, prosthesis_type, count(*) AS signal_count,
    count(*) FILTER (untimed) AS untimed_signals, count(*) FILTER (unset) AS unset_signals,
    count(*) FILTER (ahead) AS ahead_signals,
    max(lead_micros) FILTER (ahead) // 1000000 AS max_seconds_ahead,
    max(loaded_at) FILTER (untimed OR unset OR ahead) AS last_fault_at,
    last_fault_at = max(loaded_at) AS is_current
FROM (
    SELECT *, signal_time IS NULL AS untimed, signal_time = {UNSET_CLOCK} AS unset,
        epoch_us(signal_time) - epoch_us(loaded_at) AS lead_micros,
        lead_micros > 60000000 AND NOT unset AS ahead
    FROM emg_signals WHERE user_id IS NOT NULL)
GROUP BY user_id, prosthesis_type
HAVING last_fault_at IS NOT NULL
"""
