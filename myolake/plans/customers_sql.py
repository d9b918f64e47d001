"""DuckDB reference queries for the jobs in `customers`."""

import string

from myolake.plans.shared_sql import ATTRIBUTES, CURRENT_VERSIONS, strip_whitespace

# Exclude out-of-order versions that were already superseded when they arrived.
_EFFECTIVE_VERSIONS = """(
    SELECT DISTINCT * FROM customer_versions
    QUALIFY seq = max(seq) OVER (PARTITION BY id ORDER BY updated_at))"""

COMPACTED_CUSTOMERS = f"""
SELECT *, (SELECT count(*) - 1 FROM customer_versions v WHERE v.id = c.id) AS versions_dropped
FROM {CURRENT_VERSIONS} c
"""

CUSTOMER_HISTORY = f"""
WITH states AS (
    SELECT *, CASE WHEN is_deleted <> 1 THEN struct_pack({ATTRIBUTES}) END AS state
    FROM {_EFFECTIVE_VERSIONS}),
changes AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY updated_at))
SELECT id, updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to, {ATTRIBUTES}
FROM changes QUALIFY is_deleted <> 1
"""

SIGNALS_WITH_EFFECTIVE_VERSION = f"""
SELECT user_id, signal_time, muscle_group, signal_amplitude,
    CASE WHEN id IS NULL THEN 'unknown' WHEN is_deleted = 1 THEN 'deleted' ELSE 'live' END
        AS customer_state,
    seq AS version_seq,
    CASE WHEN is_deleted <> 1 THEN age END AS age,
    CASE WHEN is_deleted <> 1 THEN gender END AS gender,
    CASE WHEN is_deleted <> 1 THEN country END AS country
FROM emg_signals ASOF LEFT JOIN {_EFFECTIVE_VERSIONS} ON user_id = id AND signal_time >= updated_at
"""

CONTACT_GROUPS = f"""
WITH RECURSIVE contacts AS (
    SELECT id, unnest([
        'email ' || nullif(translate(
            {strip_whitespace("email")}, '{string.ascii_uppercase}', '{string.ascii_lowercase}'), ''),
        'phone ' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '')]) AS contact
    FROM crm_customers),
links AS (SELECT DISTINCT a.id, b.id AS other FROM contacts a JOIN contacts b USING (contact)),
reach(user_id, id) AS (
    SELECT id, id FROM crm_customers UNION SELECT user_id, other FROM reach JOIN links USING (id)),
members AS (SELECT user_id, min(id) AS group_id FROM reach GROUP BY user_id)
SELECT user_id, group_id, count(*) OVER same_group AS group_size,
    coalesce(sum(n) OVER same_group, 0)::BIGINT AS group_signals
FROM members
LEFT JOIN (SELECT user_id, count(*) AS n FROM emg_signals GROUP BY user_id) USING (user_id)
WINDOW same_group AS (PARTITION BY group_id)
"""

ERASURE_RECEIPT = f"""
SELECT id AS user_id, updated_at AS deleted_at,
    (SELECT count(*) FROM emg_signals s WHERE s.user_id = id) AS signals_removed,
    (SELECT count(*) FROM daily_reports d WHERE d.user_id = id) AS daily_rows_removed,
    EXISTS (FROM stored_reports WHERE object_key = 'report_' || id || '.json') AS report_removed
FROM {CURRENT_VERSIONS} WHERE is_deleted = 1
"""
