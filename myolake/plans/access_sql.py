"""DuckDB reference queries for the jobs in `access`."""

from myolake.plans.shared_sql import (
    cast_if,
    fresh_reports,
    json_object,
    json_text,
    strip_whitespace,
)


def _claim(key: str, fallback_key: str) -> str:
    return f"""coalesce(CASE WHEN json_exists(doc, '$.{key}')
        THEN {json_text("doc", key)} ELSE {json_text("doc", fallback_key)} END, '')"""


def _number(key: str) -> str:
    return cast_if(strip_whitespace(json_text("doc", key)), "[+-]?[0-9]+", "BIGINT")


_SIGN_INS = f"""(
    SELECT login_id, seen_at, {_claim("sub", "id")} AS principal_id,
        coalesce({json_text("doc", "preferred_username")}, '') AS username,
        {_claim("email", "default_email")} AS email,
        [item->>'$' FOR item IN json_extract(doc, '$.roles[*]') IF json_type(item) = 'VARCHAR']
            AS role_list,
        coalesce({_number("user_id")}, 0) AS user_id, {_number("crm_user_id")} AS crm_user_id
    FROM (SELECT *, {json_object("claims")} AS doc FROM identity_claims) WHERE doc IS NOT NULL)"""

PRINCIPALS = f"""
SELECT login_id, principal_id, username, email,
    coalesce(array_to_string(role_list, ','), '') AS roles, len(role_list)::INT AS role_count,
    user_id, crm_user_id
FROM {_SIGN_INS}
"""

ENTITLED_REPORTS = f"""
WITH linked AS (SELECT login_id, crm_user_id AS user_id FROM {_SIGN_INS} WHERE crm_user_id <> 0)
SELECT * EXCLUDE (report_generated_at, message) FROM {fresh_reports("linked")}
"""

LINK_CONFLICTS = f"""
SELECT principal_id, crm_user_id,
    count(*) OVER (PARTITION BY principal_id) AS customers_of_account,
    count(*) OVER (PARTITION BY crm_user_id) AS accounts_of_customer,
    count(*) AS logins, max(seen_at) AS last_seen_at
FROM {_SIGN_INS} WHERE crm_user_id <> 0 AND principal_id <> ''
GROUP BY principal_id, crm_user_id
QUALIFY customers_of_account > 1 OR accounts_of_customer > 1
"""

AUDITED_REQUESTS = f"""
SELECT request_id, r.user_id, requested_at,
    CASE WHEN coalesce(r.user_id, 0) = 0 THEN 'refused' WHEN count(s.login_id) > 0 THEN 'covered'
        ELSE 'uncovered' END AS status,
    count(s.login_id) AS covering_logins,
    last(s.login_id ORDER BY seen_at, s.login_id) AS login_id
FROM (SELECT DISTINCT * FROM report_requests WHERE request_kind IN ('view', 'generate')) r
LEFT JOIN (FROM {_SIGN_INS} WHERE crm_user_id <> 0) s ON crm_user_id = r.user_id
    AND seen_at <= requested_at AND requested_at < seen_at + INTERVAL 24 HOUR
GROUP BY request_id, r.user_id, requested_at
"""
