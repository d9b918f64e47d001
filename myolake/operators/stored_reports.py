"""Operators for reports stored in the bucket: object keys, URLs, serialization, expiry, usage."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    create_map,
    explode,
    expr,
    lit,
    regexp_extract,
    struct,
    to_json,
    when,
)

from myolake.functions.evaluation import evaluate_once, pushdown_barrier
from myolake.functions.json_values import (
    as_boolean,
    as_integer,
    as_number,
    as_text,
    parse_object,
)
from myolake.functions.times import iso_text, parse_iso_time, utc_date
from myolake.operators.reports import get_customer_identities
from myolake.operators.skew import lookup_join
from myolake.schemas import BOOLEAN, DOUBLE, LONG, TEXT, USER_REPORT

# Base URL and TTL of the cache in front of the bucket.
BASE_URL = "http://localhost:8888/reports"
CACHE_TTL = timedelta(days=7)

READ_REQUEST_KINDS = ("view", "generate")
_TIME_KEYS = ("last_activity", "report_generated_at")

# Data type -> (parser, default for a field that is missing, null or of the wrong type).
_FIELD_PARSERS = {
    LONG: (as_integer, 0),
    DOUBLE: (as_number, 0.0),
    TEXT: (as_text, ""),
    BOOLEAN: (as_boolean, False),
}


def report_key(user_id: Column) -> Column:
    """Build the object key of a user's report."""
    return concat(lit("report_"), user_id.cast("string"), lit(".json"))


def report_url(user_id: Column, base_url: str = BASE_URL) -> Column:
    """Build the URL of a user's report."""
    return concat(lit(f"{base_url}/"), report_key(user_id))


def published(objects: DataFrame) -> DataFrame:
    """Filter to objects whose key exactly matches a report key, adding the parsed `user_id`."""
    user_id = regexp_extract("object_key", "-?[0-9]+", 0).try_cast(LONG)
    with_user_id = objects.withColumn("user_id", user_id)
    return with_user_id.filter(col("object_key") == report_key(col("user_id")))


def serialize_reports(reports: DataFrame, stored_at: Column | datetime) -> DataFrame:
    """Serialize reports that have data as pretty-printed JSON, preserving null fields."""
    body = to_json(
        struct(*USER_REPORT.names), {"ignoreNullFields": "false", "pretty": "true"}
    )
    return reports.filter("has_data").select(
        report_key(col("user_id")).alias("object_key"),
        lit(stored_at).alias("stored_at"),
        body.alias("body"),
    )


def parse_bodies(objects: DataFrame, as_of: datetime) -> DataFrame:
    """Replace `body` with a parsed `report` struct, which is null unless `body` is a JSON object.

    Fields that are missing, null or of the wrong type default to 0, an empty string or false.
    `message` defaults to null and timestamps default to `as_of`.
    """
    json_fields = col("keys")

    def parse_field(name: str) -> Column:
        parser, default = _FIELD_PARSERS[USER_REPORT[name].dataType]
        value = parser(json_fields[name])
        if name in _TIME_KEYS:
            return coalesce(evaluate_once(value, parse_iso_time), lit(as_of))
        return value if name == "message" else coalesce(value, lit(default))

    report = struct(*(parse_field(name).alias(name) for name in USER_REPORT.names))
    parsed = objects.withColumn("keys", parse_object(col("body"), USER_REPORT.names))
    return parsed.withColumn(
        "report", pushdown_barrier(when(json_fields.isNotNull(), report))
    ).drop("keys", "body")


def to_served_reports(parsed: DataFrame) -> DataFrame:
    """Convert valid `parse_bodies` rows to the schema of a newly computed report.

    `user_id` comes from the object key rather than the body.
    """
    fields = [f"report.{name}" for name in USER_REPORT.names if name != "user_id"]
    last_activity = col("last_activity")
    activity_date = when(col("has_data"), utc_date(last_activity).cast("string"))
    return (
        parsed.dropna(subset=["report"])
        .select("user_id", *fields)
        .withColumn("last_activity", activity_date.otherwise(iso_text(last_activity)))
        .withColumn("report_generated_at", iso_text(col("report_generated_at")))
    )


def get_requesting_users(requests: DataFrame, kind: str) -> DataFrame:
    """Return the distinct users with a request of the given kind, excluding null and zero IDs."""
    valid_requests = requests.filter(
        (col("request_kind") == kind) & (col("user_id") != 0)
    )
    return valid_requests.select("user_id").distinct()


def get_publishing_backlog(
    requests: DataFrame, objects: DataFrame, daily_reports: DataFrame
) -> DataFrame:
    """Return users who requested a report but have none stored, flagging those who have data."""
    request_stats = (
        requests.filter(
            col("request_kind").isin(*READ_REQUEST_KINDS) & (col("user_id") != 0)
        )
        .groupBy("user_id")
        .agg(
            count_distinct("request_id").alias("requests"),
            F.min("requested_at").alias("waiting_since"),
        )
    )
    users_with_data = (
        daily_reports.select("user_id").distinct().withColumn("has_data", lit(True))
    )
    unpublished = request_stats.join(published(objects), "user_id", "anti")
    return unpublished.join(users_with_data, "user_id", "left").fillna(
        {"has_data": False}
    )


def with_cache_state(
    objects: DataFrame, requests: DataFrame, as_of: datetime, ttl: timedelta = CACHE_TTL
) -> DataFrame:
    """Return each published report with `expired` and `purged` flags for its cache entry."""
    latest_purges = (
        requests.filter(col("request_kind") == "purge")
        .groupBy("user_id")
        .agg(F.max("requested_at").alias("purged_at"))
    )
    stored_at = col("stored_at")
    return (
        published(objects)
        .join(latest_purges, "user_id", "left")
        .select(
            "user_id",
            "stored_at",
            "purged_at",
            (stored_at < lit(as_of - ttl)).alias("expired"),
            coalesce(col("purged_at") >= stored_at, lit(False)).alias("purged"),
        )
    )


def validate_published_reports(
    objects: DataFrame, customer_versions: DataFrame, daily_reports: DataFrame
) -> DataFrame:
    """Find invalid or stale published reports, returning one row per report and failed check."""
    json_fields = col("keys")
    stored_reports = (
        published(objects)
        .withColumn("keys", parse_object(col("body"), ["user_id", "username", "email"]))
        .select(
            "user_id",
            "stored_at",
            json_fields.isNotNull().alias("readable"),
            as_integer(json_fields["user_id"]).alias("stored_user"),
            as_text(json_fields["username"]).alias("stored_username"),
            as_text(json_fields["email"]).alias("stored_email"),
        )
        .fillna("")
    )
    latest_daily = daily_reports.groupBy("user_id").agg(
        F.max(struct("report_date", "created_at")).alias("day")
    )
    checks = {
        "misfiled": col("stored_user") != col("user_id"),
        "newer_data": col("day.created_at") > col("stored_at"),
        "customer_gone": col("username").isNull(),
        "identity_changed": expr(
            "username != stored_username OR email != stored_email"
        ),
    }
    failed_checks = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    findings = when(col("readable"), failed_checks).otherwise(lit(["unreadable"]))
    return (
        stored_reports.join(latest_daily, "user_id", "left")
        .join(get_customer_identities(customer_versions), "user_id", "left")
        .select("user_id", explode(findings).alias("finding"))
    )


def summarize_request_outcomes(
    requests: DataFrame, objects: DataFrame, daily_reports: DataFrame
) -> DataFrame:
    """Count requests and users by day, kind and outcome (`refused`, `hit`, `computed`, `no_data`).

    Computed reports are stored, so when a user has data but no stored report, only the first
    request counts as `computed` and the rest are hits. That first request is identified after
    pre-aggregating by user and day.
    """
    group_keys = ["user_id", "request_date", "request_kind"]
    request_counts = (
        _with_state_at_request(requests, objects, daily_reports)
        .groupBy(*group_keys, "situation")
        .agg(
            count("*").alias("n"),
            F.min(struct("requested_at", "request_id")).alias("first"),
        )
    )
    is_computable = col("situation") == "computable"
    first_computable = F.min(when(is_computable, col("first"))).over(
        Window.partitionBy("user_id")
    )
    computed_count = when(col("first") == first_computable, 1).otherwise(0)
    remaining_outcome = when(is_computable, "hit").otherwise(col("situation"))
    counts_by_outcome = create_map(
        lit("computed"), "computed", remaining_outcome, col("n") - col("computed")
    )
    return (
        request_counts.withColumn("computed", computed_count)
        .select(*group_keys, explode(counts_by_outcome).alias("outcome", "n"))
        .filter(col("n") > 0)
        .groupBy("request_date", "request_kind", "outcome")
        .agg(
            F.sum("n").alias("requests"), count_distinct("user_id").alias("user_count")
        )
    )


def _with_state_at_request(
    requests: DataFrame, objects: DataFrame, daily_reports: DataFrame
) -> DataFrame:
    """Deduplicate view and generate requests and add the report's availability at request time."""
    read_requests = requests.filter(
        col("request_kind").isin(*READ_REQUEST_KINDS)
    ).distinct()
    earliest_data = daily_reports.groupBy("user_id").agg(
        F.min("created_at").alias("data_since")
    )
    availability = earliest_data.join(
        published(objects).select("user_id", "stored_at"), "user_id", "full"
    )
    request_state = (
        when(coalesce("user_id", lit(0)) == 0, "refused")
        .when(col("stored_at") <= col("requested_at"), "hit")
        .when(col("data_since") <= col("requested_at"), "computable")
        .otherwise("no_data")
    )
    return lookup_join(read_requests, availability, ["user_id"], "left").withColumns(
        {"request_date": utc_date("requested_at"), "situation": request_state}
    )
