"""Synchronization and maintenance of the working bucket shared by all report jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, get_json_object, lit, when

from myolake import tables
from myolake.batch.erasure import get_deleted_customers
from myolake.batch.publishing import publish, refresh_reports, serve_reports
from myolake.functions.times import iso_text
from myolake.operators.stored_reports import get_requesting_users
from myolake.schemas import USER_REPORT
from myolake.sources.bucket import ERASED, KEPT, ReportBucket
from myolake.sources.inputs import read_table
from myolake.sources.warehouse import Warehouse


def sync_working_bucket(
    warehouse: Warehouse, data_dir: str, folder: str | None = None
) -> ReportBucket:
    """Import new objects from `stored_reports` into the warehouse's bucket, and return it."""
    manifest = warehouse.table(tables.BUCKET_MANIFEST)
    bucket = ReportBucket(folder or warehouse.path("reports"), manifest)
    bucket.take_in(read_table(warehouse.spark, data_dir, "stored_reports"))
    return bucket


def has_working_bucket(warehouse: Warehouse) -> bool:
    """Return whether any job has stored reports in this warehouse."""
    return warehouse.table(tables.BUCKET_MANIFEST).exists()


def read_current_objects(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    """Read the objects of the working bucket in `output_dir`, falling back to `stored_reports`."""
    if output_dir and has_working_bucket(warehouse := Warehouse(spark, output_dir)):
        return sync_working_bucket(warehouse, data_dir).objects()
    return read_table(spark, data_dir, "stored_reports")


def run_bucket_maintenance(
    bucket: ReportBucket,
    requests: DataFrame,
    versions: DataFrame,
    daily: DataFrame,
    as_of: datetime,
) -> None:
    """Serve, publish, refresh and erase reports in order; each stage sees the earlier changes.

    Stages skip completed work, so rerunning resumes an interrupted run.
    """
    deleted = get_deleted_customers(versions)
    bucket = ReportBucket(bucket.folder, bucket.manifest, withheld=deleted)
    # Skip files from an earlier attempt of this run; their own stage adds them to the manifest.
    generated_at = get_json_object("body", "$.report_generated_at")
    bucket.take_in_files(unless=generated_at == iso_text(lit(as_of)))
    serve_reports(
        get_requesting_users(requests, "view"), bucket, versions, daily, as_of
    )
    publish(get_requesting_users(requests, "generate"), bucket, versions, daily, as_of)
    refresh_reports(requests, bucket, versions, daily, as_of, outdate_purges=False)
    bucket.erase(deleted, as_of)


def get_object_states(bucket: ReportBucket) -> DataFrame:
    """Return every key ever stored in the bucket, with its `last_action` and write details."""
    action = col("last_action")
    report = when(~action.isin(KEPT, ERASED), from_json("body", USER_REPORT))
    return bucket.manifest.read().select(
        "object_key",
        action,
        when(action != ERASED, col("stored_at")).alias("stored_at"),
        *(report[name].alias(name) for name in ("username", "last_activity")),
    )
