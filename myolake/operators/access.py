"""Logged-in principals and the reports they can access.

These operators filter data for audits and exports. They do not verify the identity claims.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from myolake.functions.json_values import as_array, as_text, parse_object
from myolake.functions.numbers import parse_integer
from myolake.functions.times import floor_time, to_micros
from myolake.operators.ordering import with_running_aggregates
from myolake.operators.reports import build_reports_for_users
from myolake.operators.skew import lookup_join
from myolake.session import materialize

SESSION_LIFETIME = timedelta(hours=24)

_CLAIMS = (
    "sub",
    "id",
    "preferred_username",
    "email",
    "default_email",
    "roles",
    "user_id",
    "crm_user_id",
)


def parse_principals(logins: DataFrame) -> DataFrame:
    """Parse each login's `claims` into typed columns, dropping those that are not a JSON object.

    An external identity provider sends `id` and `default_email`, the fallbacks for a missing `sub`
    and `email`. `user_id` and `crm_user_id` must be JSON strings. Non-string roles are ignored.
    """
    claims = col("keys")

    def get_claim(*names: str) -> Column:
        return as_text(coalesce(*(claims[name] for name in names)))

    roles = array_compact(transform(as_array(claims["roles"]), as_text))
    return (
        logins.withColumn("keys", parse_object(col("claims"), _CLAIMS))
        .filter(claims.isNotNull())
        .select(
            "login_id",
            "seen_at",
            get_claim("sub", "id").alias("principal_id"),
            get_claim("preferred_username").alias("username"),
            get_claim("email", "default_email").alias("email"),
            coalesce(roles, array()).alias("roles"),
            coalesce(parse_integer(get_claim("user_id")), lit(0)).alias("user_id"),
            parse_integer(get_claim("crm_user_id")).alias("crm_user_id"),
        )
        .fillna("")
    )


def reports_by_login(
    principals: DataFrame, versions: DataFrame, daily: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the customer's report for each `parse_principals` row that is linked to a customer."""
    linked = materialize(
        _filter_linked(principals).selectExpr("login_id", "crm_user_id AS user_id")
    )
    reports = build_reports_for_users(
        linked.select("user_id").distinct(), versions, daily, as_of
    )
    return lookup_join(linked, reports, ["user_id"], "inner")


def find_link_conflicts(principals: DataFrame) -> DataFrame:
    """Return the links between accounts and customers that are not one-to-one."""
    links = materialize(
        _filter_linked(principals)
        .filter(col("principal_id") != "")
        .groupBy("principal_id", "crm_user_id")
        .agg(count("*").alias("logins"), F.max("seen_at").alias("last_seen_at"))
    )
    count_cols = {
        "principal_id": "customers_of_account",
        "crm_user_id": "accounts_of_customer",
    }
    with_counts = links
    for key, count_col in count_cols.items():
        duplicate_keys = (
            links.groupBy(key)
            .agg(count("*").alias(count_col))
            .filter(col(count_col) > 1)
        )
        with_counts = lookup_join(with_counts, duplicate_keys, [key], "left")
    conflicts = with_counts.dropna(how="all", subset=list(count_cols.values()))
    return conflicts.fillna(1, list(count_cols.values())).select(
        *count_cols, *count_cols.values(), "logins", "last_seen_at"
    )


def linked_sign_ins(logins: DataFrame) -> DataFrame:
    """Return `login_id`, `seen_at` and the CRM ID (as `user_id`) of each customer-linked login."""
    return _filter_linked(parse_principals(logins)).selectExpr(
        "crm_user_id AS user_id", "login_id", "seen_at"
    )


def audit_requests(requests: DataFrame, sign_ins: DataFrame) -> DataFrame:
    """Add `status`, `covering_logins` and the latest active session's `login_id` to each request.

    To avoid a range join, each sign-in emits +1 on its customer's timeline and -1 when the session
    expires. The running sum at the time of a request is the number of active sessions.
    """
    start_event = struct(col("seen_at"), lit(1), struct("seen_at", "login_id"))
    expires_at = timestamp_micros(unix_micros("seen_at") + to_micros(SESSION_LIFETIME))
    event_schema = "STRUCT<requested_at: TIMESTAMP, change: INT, login: STRUCT<at: TIMESTAMP, id: LONG>>"
    events = array(
        start_event.cast(event_schema),
        struct(expires_at, lit(-1), lit(None)).cast(event_schema),
    )
    keys = ["user_id", "requested_at"]
    timeline = materialize(
        sign_ins.select("user_id", inline(events))
        .unionByName(
            requests.filter("user_id != 0").select(keys), allowMissingColumns=True
        )
        .groupBy(*keys)
        .agg(F.sum("change").alias("change"), F.max("login").alias("login"))
        .withColumn("block", floor_time("requested_at", timedelta(hours=6)))
    )
    aggregates = {"covering_logins": ("sum", "change"), "latest": ("max", "login")}
    active_sessions = (
        with_running_aggregates(
            timeline, "user_id", "block", "requested_at", **aggregates
        )
        .filter("covering_logins > 0")
        .selectExpr(*keys, "covering_logins", "latest.id AS login_id")
    )
    status = (
        when(coalesce("user_id", lit(0)) == 0, "refused")
        .when(col("covering_logins") > 0, "covered")
        .otherwise("uncovered")
    )
    joined = lookup_join(requests, active_sessions, keys, "left").fillna(
        {"covering_logins": 0}
    )
    return joined.select(
        *requests.columns, status.alias("status"), "covering_logins", "login_id"
    )


def _filter_linked(principals: DataFrame) -> DataFrame:
    return principals.filter(col("crm_user_id") != 0)
