"""DuckDB reference query for the job in `live`."""

from myolake.plans.changes_sql import DIMENSION_AFTER_MESSAGES
from myolake.plans.loads_sql import LOADED_SIGNALS

SUMMARY_AFTER_FEEDS = f"""
SELECT user_id, name, country, count(*) AS total_signals,
    avg(signal_duration) AS avg_signal_duration_sec, avg(signal_amplitude) AS avg_signal_amplitude,
    max(signal_frequency) AS max_frequency, max(signal_time) AS last_signal_time
FROM (SELECT * EXCLUDE (loaded_at) FROM emg_signals UNION ALL ({LOADED_SIGNALS}))
JOIN ({DIMENSION_AFTER_MESSAGES}) ON user_id = id AND is_deleted <> 1
GROUP BY user_id, name, country
"""
