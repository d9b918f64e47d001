"""The report bucket and the requests that it answers.

Input tables are never changed. Jobs that store reports keep a working bucket in their output
folder: a manifest, which takes in what is new in `stored_reports` on every run, and files in
`bucket_dir`, by default `reports` in the output folder. Jobs that only read look at that bucket
if they are given its `output_dir`, and at `stored_reports` otherwise.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from myolake import tables
from myolake.batch.publishing import publish, refresh_reports, serve_reports
from myolake.batch.upkeep import (
    read_current_objects,
    run_bucket_maintenance,
    get_object_states,
    sync_working_bucket,
)
from myolake.operators.stored_reports import (
    BASE_URL,
    parse_bodies,
    published,
    get_publishing_backlog,
    validate_published_reports,
    report_url,
    summarize_request_outcomes,
    get_requesting_users,
    with_cache_state,
)
from myolake.plans import DEFAULT_AS_OF
from myolake.session import materialize
from myolake.sources.inputs import read_table
from myolake.sources.warehouse import Warehouse


def serve_user_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    bucket_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Serve all view requests in one batch, using stored reports where available.

    Missing reports are computed, and stored if they have data.
    """
    return serve_reports(
        get_requesting_users(read_table(spark, data_dir, "report_requests"), "view"),
        sync_working_bucket(Warehouse(spark, output_dir), data_dir, bucket_dir),
        read_table(spark, data_dir, "customer_versions"),
        read_table(spark, data_dir, "daily_reports"),
        as_of,
    )


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    bucket_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Ensure each requested report is stored as a named file, and return its URL."""
    return publish(
        get_requesting_users(
            read_table(spark, data_dir, "report_requests"), "generate"
        ),
        sync_working_bucket(Warehouse(spark, output_dir), data_dir, bucket_dir),
        read_table(spark, data_dir, "customer_versions"),
        read_table(spark, data_dir, "daily_reports"),
        as_of,
        base_url,
    ).drop("report_generated_at", "has_data", "message")


def refresh_published_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    bucket_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Republish only the expired and purged reports, using current data."""
    return refresh_reports(
        read_table(spark, data_dir, "report_requests"),
        sync_working_bucket(Warehouse(spark, output_dir), data_dir, bucket_dir),
        read_table(spark, data_dir, "customer_versions"),
        read_table(spark, data_dir, "daily_reports"),
        as_of,
    ).drop("has_data", "message")


def report_bucket_upkeep(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    bucket_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Serve, publish, refresh and delete reports in one bucket, and return each key's final state.

    Also writes the published reports and the publishing backlog to separate tables.
    """
    warehouse = Warehouse(spark, output_dir)
    bucket = sync_working_bucket(warehouse, data_dir, bucket_dir)
    requests = read_table(spark, data_dir, "report_requests")
    daily_reports = read_table(spark, data_dir, "daily_reports")
    run_bucket_maintenance(
        bucket,
        requests,
        read_table(spark, data_dir, "customer_versions"),
        daily_reports,
        as_of,
    )
    objects = bucket.objects()
    warehouse.table(tables.PUBLISHED_REPORTS).replace(published(objects))
    warehouse.table(tables.UNPUBLISHED_USERS).replace(
        get_publishing_backlog(requests, objects, daily_reports)
    )
    return get_object_states(bucket)


def reports_to_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Select the published reports whose cache entry is over seven days old or was purged."""
    objects = read_current_objects(spark, data_dir, output_dir)
    requests = read_table(spark, data_dir, "report_requests")
    return (
        with_cache_state(objects, requests, as_of)
        .filter("expired OR purged")
        .drop("purged_at")
    )


def unpublished_users(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """List users who requested a report but have none stored, flagging those who have data."""
    return get_publishing_backlog(
        read_table(spark, data_dir, "report_requests"),
        read_current_objects(spark, data_dir, output_dir),
        read_table(spark, data_dir, "daily_reports"),
    )


def list_published_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    base_url: str = BASE_URL,
) -> DataFrame:
    """List each published report with its user, size and URL."""
    return published(read_current_objects(spark, data_dir, output_dir)).select(
        "user_id",
        "object_key",
        "stored_at",
        octet_length("body").cast("long").alias("size_bytes"),
        report_url(col("user_id"), base_url).alias("url"),
    )


def read_stored_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Parse all published reports into typed rows, writing malformed ones to a separate table."""
    objects = published(read_current_objects(spark, data_dir, output_dir))
    parsed = materialize(parse_bodies(objects, as_of))
    is_malformed = col("report").isNull()
    Warehouse(spark, output_dir).table(tables.UNREADABLE_REPORTS).replace(
        parsed.filter(is_malformed)
    )
    return parsed.filter(~is_malformed).select("object_key", "report.*")


def outdated_stored_reports(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Audit the bucket for reports that are malformed, stored under the wrong key or stale."""
    return validate_published_reports(
        read_current_objects(spark, data_dir, output_dir),
        read_table(spark, data_dir, "customer_versions"),
        read_table(spark, data_dir, "daily_reports"),
    )


def request_outcomes_daily(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count daily report requests by outcome, such as bucket hit, computed or no data."""
    return summarize_request_outcomes(
        read_table(spark, data_dir, "report_requests"),
        read_current_objects(spark, data_dir, output_dir),
        read_table(spark, data_dir, "daily_reports"),
    )
