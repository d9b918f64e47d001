"""DuckDB reference queries for the jobs in `bucket`."""

from myolake.plans.shared_sql import (
    AS_OF,
    CURRENT_VERSIONS,
    LATEST_METRICS,
    LIVE_CUSTOMERS,
    cast_if,
    fresh_reports,
    json_integer,
    json_object,
    json_text,
)

_ISO_TIME = (
    r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
)

_PUBLISHED = f"""(
    SELECT TRY_CAST(regexp_extract(object_key, '^report_(0|-?[1-9][0-9]*)[.]json$', 1) AS BIGINT)
        AS user_id, *, {json_object("body")} AS doc
    FROM stored_reports WHERE user_id IS NOT NULL)"""

_REPORTS_WITH_DATA = fresh_reports("(SELECT DISTINCT user_id FROM daily_reports)")


def _number(key: str) -> str:
    return f"""CASE WHEN json_type(doc, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (doc->>'$.{key}')::DOUBLE ELSE 0 END"""


def _time(key: str) -> str:
    text = json_text("doc", key)
    return f"""coalesce(
        {cast_if(text, _ISO_TIME, "TIMESTAMPTZ")},
        CASE WHEN length({text}) = 8 THEN try_strptime({text}, '%Y%m%d')::TIMESTAMPTZ END,
        {AS_OF})"""


def _iso_text(timestamp: str) -> str:
    return f"replace(strftime({timestamp}, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')"


def _requesting_users(request_kind: str) -> str:
    return f"""(
    SELECT DISTINCT user_id FROM report_requests WHERE request_kind = '{request_kind}' AND user_id <> 0)"""


_CACHE_STATE = f"""(
    SELECT user_id, stored_at, stored_at < {AS_OF} - INTERVAL 7 DAY AS expired,
        EXISTS (
            FROM report_requests r
            WHERE r.user_id = p.user_id AND request_kind = 'purge' AND requested_at >= stored_at)
        AS purged
    FROM {_PUBLISHED} p)"""

DUE_REPORTS = f"FROM {_CACHE_STATE} WHERE expired OR purged"

PUBLISHING_BACKLOG = f"""
SELECT user_id, count(DISTINCT request_id) AS requests, min(requested_at) AS waiting_since,
    user_id IN (SELECT user_id FROM daily_reports) AS has_data
FROM report_requests ANTI JOIN {_PUBLISHED} USING (user_id)
WHERE request_kind IN ('view', 'generate') AND user_id <> 0 GROUP BY user_id
"""

PUBLISHED_REPORTS = f"""
SELECT user_id, object_key, stored_at, strlen(body) AS size_bytes,
    'http://localhost:8888/reports/' || object_key AS url
FROM {_PUBLISHED}
"""

TYPED_REPORTS = f"""
SELECT object_key, coalesce({json_integer("doc", "user_id")}, 0) AS user_id,
    coalesce({json_text("doc", "username")}, '') AS username,
    coalesce({json_text("doc", "email")}, '') AS email,
    coalesce({json_integer("doc", "total_sessions")}, 0) AS total_sessions,
    coalesce({json_integer("doc", "total_signals")}, 0) AS total_signals,
    {_number("total_usage_time")} AS total_usage_time,
    {_number("average_session_time")} AS average_session_time,
    coalesce({json_text("doc", "muscle_groups")}, '') AS muscle_groups,
    {_number("average_accuracy")} AS average_accuracy,
    {_time("last_activity")} AS last_activity,
    {_time("report_generated_at")} AS report_generated_at,
    coalesce((doc->'$.has_data')::VARCHAR = 'true', false) AS has_data,
    {json_text("doc", "message")} AS message
FROM {_PUBLISHED} WHERE doc IS NOT NULL
"""

SERVED_REPORTS = f"""
WITH kept AS (
    SELECT u.user_id, t.* EXCLUDE (object_key, user_id) REPLACE (
        CASE WHEN has_data THEN last_activity::DATE::VARCHAR ELSE {_iso_text("last_activity")} END
            AS last_activity,
        {_iso_text("report_generated_at")} AS report_generated_at)
    FROM {_requesting_users("view")} u
    JOIN ({TYPED_REPORTS}) t ON object_key = 'report_' || u.user_id || '.json'),
missing AS (FROM {_requesting_users("view")} ANTI JOIN kept USING (user_id))
SELECT *, 'stored' AS origin FROM kept
UNION ALL
SELECT *, 'fresh' FROM {fresh_reports("missing")}
"""

REPORT_LINKS = f"""
SELECT u.user_id,
    CASE WHEN p.user_id IS NOT NULL THEN 'existing' WHEN has_data THEN 'published'
        ELSE 'no_data' END AS status,
    CASE WHEN status <> 'no_data'
        THEN 'http://localhost:8888/reports/report_' || u.user_id || '.json' END AS url,
    f.* EXCLUDE (user_id, report_generated_at, has_data, message)
FROM {_requesting_users("generate")} u
LEFT JOIN {_PUBLISHED} p ON p.user_id = u.user_id
LEFT JOIN (FROM {_REPORTS_WITH_DATA} ANTI JOIN {_PUBLISHED} USING (user_id)) f ON f.user_id = u.user_id
"""

REFRESHED_REPORTS = f"""
SELECT user_id,
    CASE WHEN NOT (expired OR purged) THEN 'kept' WHEN has_data THEN 'replaced'
        ELSE 'no_data' END AS status,
    f.* EXCLUDE (user_id, has_data, message)
FROM {_CACHE_STATE}
LEFT JOIN (FROM {_REPORTS_WITH_DATA} SEMI JOIN ({DUE_REPORTS}) USING (user_id)) f USING (user_id)
"""

REPORT_FINDINGS = f"""
FROM (
    SELECT user_id, unnest(CASE WHEN doc IS NULL THEN ['unreadable'] ELSE [
        CASE WHEN {json_integer("doc", "user_id")} <> user_id THEN 'misfiled' END,
        CASE WHEN source_created_at > stored_at THEN 'newer_data' END,
        CASE WHEN id IS NULL THEN 'customer_gone'
            WHEN coalesce(name, '') <> coalesce({json_text("doc", "username")}, '')
                OR coalesce(email, '') <> coalesce({json_text("doc", "email")}, '')
            THEN 'identity_changed' END] END) AS finding
    FROM {_PUBLISHED}
    LEFT JOIN {LATEST_METRICS} USING (user_id)
    LEFT JOIN {LIVE_CUSTOMERS} ON id = user_id)
WHERE finding IS NOT NULL
"""

REQUEST_OUTCOMES = f"""
WITH asked AS (
    SELECT *,
        EXISTS (FROM {_PUBLISHED} p WHERE p.user_id = r.user_id AND stored_at <= requested_at)
            AS in_bucket,
        EXISTS (FROM daily_reports d WHERE d.user_id = r.user_id AND created_at <= requested_at)
            AS has_data
    FROM (SELECT DISTINCT * FROM report_requests WHERE request_kind IN ('view', 'generate')) r),
answered AS (
    SELECT *, CASE WHEN coalesce(user_id, 0) = 0 THEN 'refused'
        WHEN in_bucket OR bool_or(has_data AND NOT in_bucket) OVER earlier THEN 'hit'
        WHEN has_data THEN 'computed' ELSE 'no_data' END AS outcome
    FROM asked
    WINDOW earlier AS (
        PARTITION BY user_id ORDER BY requested_at, request_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT requested_at::DATE AS request_date, request_kind, outcome, count(*) AS requests,
    count(DISTINCT user_id) AS user_count
FROM answered GROUP BY ALL
"""

BUCKET_AFTER_MAINTENANCE = f"""
WITH touched AS (
    SELECT 'report_' || user_id || '.json' AS object_key, username, last_activity,
        CASE WHEN doc IS NULL AND user_id <> 0 AND views > 0 THEN 'served'
            WHEN body IS NULL AND user_id <> 0 AND generates > 0 THEN 'published' END AS asked,
        CASE WHEN asked IS NULL THEN stored_at ELSE {AS_OF} END AS dated,
        CASE WHEN dated < {AS_OF} - INTERVAL 7 DAY OR dated <= purged_at THEN 'refreshed'
            ELSE asked END AS written
    FROM {_REPORTS_WITH_DATA} LEFT JOIN {_PUBLISHED} USING (user_id) LEFT JOIN (
        SELECT user_id, max(requested_at) FILTER (request_kind = 'purge') AS purged_at,
            count_if(request_kind = 'view') AS views,
            count_if(request_kind = 'generate') AS generates
        FROM report_requests GROUP BY user_id) USING (user_id)),
states AS (
    SELECT *, object_key IN (
        SELECT 'report_' || id || '.json' FROM {CURRENT_VERSIONS} WHERE is_deleted = 1) AS erased
    FROM stored_reports FULL JOIN (FROM touched WHERE written IS NOT NULL) USING (object_key))
SELECT object_key, coalesce(written, 'kept') AS last_action,
    if(written IS NULL, stored_at, {AS_OF}) AS stored_at, username, last_activity
FROM states WHERE NOT erased
UNION ALL BY NAME
SELECT object_key, 'erased' AS last_action FROM states WHERE erased
"""
