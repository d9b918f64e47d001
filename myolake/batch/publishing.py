"""Serving, publishing, refreshing and exporting user reports."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, from_json, greatest, lit, when

from myolake.functions.times import parse_iso_time
from myolake.operators.reports import build_reports_for_users
from myolake.operators.stored_reports import (
    BASE_URL,
    serialize_reports,
    to_served_reports,
    parse_bodies,
    published,
    report_url,
    with_cache_state,
)
from myolake.schemas import USER_REPORT
from myolake.session import materialize, get_shuffle_partitions
from myolake.sources.bucket import ReportBucket
from myolake.sources.object_files import EXISTS, FAILED, WRITTEN
from myolake.sources.table import Table

_REPORT_FIELDS = [f"report.{name}" for name in USER_REPORT.names if name != "user_id"]


def serve_reports(
    users: DataFrame,
    bucket: ReportBucket,
    versions: DataFrame,
    daily: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return each user's report and its `origin`: `stored` if a readable one exists, else `fresh`.

    Stored reports are served regardless of age. Fresh reports are stored if they have data.
    """
    # Repartition explicitly: Spark sizes tasks by bytes, but parsing costs far more than shuffling.
    repartitioned = users.repartition(
        get_shuffle_partitions(users.sparkSession), "user_id"
    )
    joined = repartitioned.join(published(bucket.objects()), "user_id", "left")
    parsed = materialize(parse_bodies(joined, as_of))
    fresh = materialize(
        build_reports_for_users(parsed.filter("report IS NULL"), versions, daily, as_of)
    )
    bucket.put(serialize_reports(fresh, as_of), "served", replace=True)
    stored = to_served_reports(parsed).withColumn("origin", lit("stored"))
    return stored.unionByName(fresh.withColumn("origin", lit("fresh")))


def publish(
    users: DataFrame,
    bucket: ReportBucket,
    versions: DataFrame,
    daily: DataFrame,
    as_of: datetime,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Store a report for each user without one, and return every user's `status` and `url`.

    The status is `existing`, `published`, `no_data` or `failed`; the last two have a null URL.
    Newly published rows also include the report as read back from its file.
    """
    requested = materialize(
        users.join(published(bucket.objects().drop("body")), "user_id", "left")
    )
    has_report = col("object_key").isNotNull()
    fresh = build_reports_for_users(
        requested.filter(~has_report), versions, daily, as_of
    )
    results = _read_back_reports(
        bucket.put(serialize_reports(fresh, as_of), "published")
    )
    outcome = col("outcome")
    status = (
        when(has_report | (outcome == EXISTS), "existing")
        .when(outcome == WRITTEN, "published")
        .when(outcome == FAILED, "failed")
        .otherwise("no_data")
    )
    url = when(has_report | (outcome != FAILED), report_url(col("user_id"), base_url))
    return requested.join(results, "user_id", "left").select(
        "user_id", status.alias("status"), url.alias("url"), *_REPORT_FIELDS
    )


def refresh_reports(
    requests: DataFrame,
    bucket: ReportBucket,
    versions: DataFrame,
    daily: DataFrame,
    as_of: datetime,
    outdate_purges: bool = True,
) -> DataFrame:
    """Replace expired or purged reports, and return each report's `status`.

    The status is `kept`, `replaced`, `no_data` or `failed`. Replaced rows also include the new
    report as read back from its file. New reports are timestamped `as_of`. With `outdate_purges`,
    the timestamp is moved past any later purge so that the next run does not process it again.
    """
    reports = materialize(with_cache_state(bucket.objects(), requests, as_of))
    is_stale = col("expired") | col("purged")
    fresh = build_reports_for_users(
        reports.filter(is_stale), versions, daily, as_of
    ).join(reports, "user_id")
    after_purge = greatest(
        lit(as_of), expr("timestamp_micros(unix_micros(purged_at) + 1)")
    )
    stored_at = after_purge if outdate_purges else as_of
    results = _read_back_reports(
        bucket.put(serialize_reports(fresh, stored_at), "refreshed", replace=True)
    )
    status = (
        when(~is_stale, "kept")
        .when(col("outcome") == WRITTEN, "replaced")
        .when(col("outcome").isNull(), "no_data")
        .otherwise("failed")
    )
    joined = reports.join(results, "user_id", "left")
    return joined.select("user_id", status.alias("status"), *_REPORT_FIELDS)


def export_reports(reports: DataFrame, folder: str, manifest: Table) -> DataFrame:
    """Write `reports` to a new folder as JSON Lines, and return them as read back.

    The manifest maps each user to a file. It is updated only after the export completes.
    """
    reports.select(*USER_REPORT.names).write.json(
        folder, encoding="UTF-8", ignoreNullFields=False
    )
    exported = reports.sparkSession.read.schema(USER_REPORT).json(
        folder, mode="FAILFAST"
    )
    manifest.replace(
        exported.select(
            "user_id",
            col("_metadata.file_path").alias("path"),
            parse_iso_time(col("report_generated_at")).alias("report_generated_at"),
        )
    )
    return exported


def _read_back_reports(outcomes: DataFrame) -> DataFrame:
    """Return each user's write `outcome` and, if the file was written, its parsed `report`."""
    report = when(col("outcome") == WRITTEN, from_json("body", USER_REPORT))
    return published(outcomes).select("user_id", "outcome", report.alias("report"))
