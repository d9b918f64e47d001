"""Jobs that compute, format and export user reports."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, rint

from myolake import tables
from myolake.batch.publishing import export_reports
from myolake.operators.reports import (
    format_for_display,
    get_latest_metrics,
    compute_monthly_totals,
    explode_muscle_items,
    build_reports_for_users,
    build_customer_reports,
    build_reports_with_data,
)
from myolake.plans import DEFAULT_AS_OF
from myolake.plans.days import daily_rollup
from myolake.session import materialize
from myolake.sources.inputs import read_table
from myolake.sources.warehouse import Warehouse
from myolake.streaming.runner import StreamRunner, await_completion
from myolake.streaming.usage import maintain_report_metrics


def single_user_report(
    spark: SparkSession,
    data_dir: str,
    *,
    user_id: int = 7,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute one user's report, with both key filters pushed down to the Parquet scans."""
    user = spark.sql(
        "SELECT * FROM VALUES (bigint(:id)) AS wanted(user_id)", {"id": user_id}
    )
    versions = read_table(spark, data_dir, "customer_versions").filter(
        col("id") == user_id
    )
    daily = read_table(spark, data_dir, "daily_reports").filter(
        col("user_id") == user_id
    )
    return build_reports_for_users(user, versions, daily, as_of)


def export_reports_json(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Export the current report of every user with data as JSON, with a manifest."""
    warehouse = Warehouse(spark, output_dir)
    versions = read_table(spark, data_dir, "customer_versions")
    reports = build_reports_with_data(
        versions, read_table(spark, data_dir, "daily_reports"), as_of
    )
    return export_reports(
        reports, warehouse.new_path("exports"), warehouse.table(tables.EXPORT_MANIFEST)
    )


def signals_to_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the daily rollup, build reports for non-deleted customers and export those with data."""
    warehouse = Warehouse(spark, output_dir)
    daily = daily_rollup(spark, data_dir, output_dir=warehouse.root, as_of=as_of)
    reports = build_customer_reports(
        read_table(spark, data_dir, "customer_versions"), daily, as_of
    )
    # Durations are whole seconds, so rounding removes the floating-point error in average * count.
    reports = materialize(
        reports.withColumn("total_usage_time", rint("total_usage_time"))
    )
    manifest = warehouse.table(tables.EXPORT_MANIFEST)
    export_reports(reports.filter("has_data"), warehouse.new_path("exports"), manifest)
    return reports.drop("average_accuracy", "report_generated_at", "message")


def current_reports_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Update each user's stored report metrics as daily rows and corrections arrive."""
    warehouse = Warehouse(spark, output_dir)
    metrics_table = warehouse.table(tables.CURRENT_REPORTS)
    runner = StreamRunner(warehouse.checkpoint("figures"))
    for delivery in warehouse.inbox("figures", data_dir, "daily_reports").deliveries(
        every
    ):
        await_completion(
            maintain_report_metrics(delivery.stream(), metrics_table, runner)
        )
    return metrics_table.read()


def report_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each user's durations, accuracy and dates for display on the report page."""
    return format_for_display(
        get_latest_metrics(read_table(spark, data_dir, "daily_reports"))
    )


def explode_report_muscles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each report's muscle list into one row per trimmed item, with its position."""
    return explode_muscle_items(
        get_latest_metrics(read_table(spark, data_dir, "daily_reports"))
    )


def monthly_usage_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily reports by user and month, using only the latest version of each day."""
    return compute_monthly_totals(read_table(spark, data_dir, "daily_reports"))
