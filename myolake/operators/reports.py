"""User reports: metrics for each user's latest day, with their current name and email."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    posexplode,
    split,
    trunc,
    try_divide,
    when,
)

from myolake.functions.display import duration_text, percent_text, time_text
from myolake.functions.text import strip
from myolake.functions.times import iso_text, utc_midnight
from myolake.operators.dimension import VERSION_ORDER_COLUMNS, get_live_customers
from myolake.operators.ordering import max_row_per_key
from myolake.operators.skew import bloom_filter_rows
from myolake.schemas import DAILY_REPORT, INT, USER_REPORT

# Shown to a user who has no daily row: "no report data yet".
NO_DATA_MESSAGE = "Данные отчёта пока отсутствуют"

REPORT_METRICS = (
    "total_sessions",
    "total_signals",
    "total_usage_time",
    "average_session_time",
    "muscle_groups",
    "average_accuracy",
    "last_activity",
)


def get_latest_daily_rows(daily: DataFrame) -> DataFrame:
    """Return the latest correction of each user's most recent daily row."""
    df = daily.select(*DAILY_REPORT.names)
    return max_row_per_key(df, ["user_id"], ["report_date", "created_at"])


def get_latest_metrics(daily: DataFrame) -> DataFrame:
    """Return the `REPORT_METRICS` for each user's latest day. Totals are not cumulative."""
    return get_latest_daily_rows(daily).select(
        "user_id",
        col("session_count").alias("total_sessions"),
        "total_signals",
        (col("avg_duration") * col("session_count")).alias("total_usage_time"),
        col("avg_duration").alias("average_session_time"),
        "muscle_groups",
        coalesce("avg_accuracy", lit(0.0)).alias("average_accuracy"),
        col("report_date").cast("string").alias("last_activity"),
        col("created_at").alias("source_created_at"),
    )


def get_customer_identities(versions: DataFrame) -> DataFrame:
    """Return each live customer's `username` and `email`, replacing nulls with empty strings."""
    projected = versions.select(
        "id", *VERSION_ORDER_COLUMNS, "is_deleted", "name", "email"
    )
    identities = get_live_customers(projected).selectExpr(
        "id AS user_id", "name AS username", "email"
    )
    return identities.fillna("")


def build_reports_for_users(
    users: DataFrame,
    versions: DataFrame,
    daily: DataFrame,
    as_of: datetime,
    no_data_message: str = NO_DATA_MESSAGE,
) -> DataFrame:
    """Build a report for each distinct `user_id` in `users`, even without customer or daily rows.

    A Bloom filter prunes other users' rows as they are read, before any aggregation.
    """
    users = users.select("user_id")
    metrics = get_latest_metrics(bloom_filter_rows(daily, users, ["user_id"]))
    identities = get_customer_identities(
        bloom_filter_rows(versions, users.toDF("id"), ["id"])
    )
    joined = users.join(metrics, "user_id", "left").join(identities, "user_id", "left")
    return _finalize_reports(joined, as_of, no_data_message)


def build_reports_with_data(
    versions: DataFrame, daily: DataFrame, as_of: datetime
) -> DataFrame:
    """Build a report for every user who has a daily row."""
    return _finalize_reports(
        get_latest_metrics(daily).join(
            get_customer_identities(versions), "user_id", "left"
        ),
        as_of,
    )


def build_customer_reports(
    versions: DataFrame, daily: DataFrame, as_of: datetime
) -> DataFrame:
    """Build a report for every live customer."""
    return _finalize_reports(
        get_customer_identities(versions).join(
            get_latest_metrics(daily), "user_id", "left"
        ),
        as_of,
    )


def format_for_display(metrics: DataFrame) -> DataFrame:
    """Format the output of `get_latest_metrics` for the report page."""
    return metrics.select(
        "user_id",
        duration_text(col("total_usage_time")).alias("usage_time_text"),
        duration_text(col("average_session_time")).alias("session_time_text"),
        percent_text(col("average_accuracy")).alias("accuracy_text"),
        time_text(utc_midnight(col("last_activity").cast("date"))).alias(
            "last_activity_text"
        ),
        time_text(col("source_created_at")).alias("created_text"),
    )


def explode_muscle_items(reports: DataFrame) -> DataFrame:
    """Explode `muscle_groups` into one trimmed `muscle` per position, keeping empty items."""
    items = posexplode(split("muscle_groups", ",")).alias("item_no", "muscle")
    return reports.select("user_id", items).withColumn("muscle", strip(col("muscle")))


def compute_monthly_totals(daily: DataFrame) -> DataFrame:
    """Compute totals per user and calendar month, using only each day's latest correction."""
    df = daily.select(*DAILY_REPORT.names)
    latest = max_row_per_key(df, ["user_id", "report_date"], ["created_at"])
    usage_time = F.sum(col("avg_duration") * col("session_count"))
    accuracy = col("avg_accuracy")
    signal_count = col("total_signals")
    total_weight = F.sum(when(accuracy.isNotNull(), signal_count))
    return latest.groupBy(
        "user_id", trunc("report_date", "month").alias("month_start")
    ).agg(
        count("*").cast(INT).alias("days_reported"),
        F.sum("session_count").alias("total_sessions"),
        F.sum(signal_count).alias("total_signals"),
        usage_time.alias("total_usage_time"),
        try_divide(usage_time, F.sum("session_count")).alias("average_session_time"),
        try_divide(F.sum(accuracy * signal_count), total_weight).alias(
            "average_accuracy"
        ),
    )


def _finalize_reports(
    joined: DataFrame, as_of: datetime, message: str = NO_DATA_MESSAGE
) -> DataFrame:
    """Convert joined metrics and identities to reports, filling missing values with defaults."""
    generated_at = iso_text(lit(as_of))
    has_data = col("last_activity").isNotNull()
    defaults = {
        "username": "",
        "email": "",
        "total_sessions": 0,
        "total_signals": 0,
        "total_usage_time": 0.0,
        "average_session_time": 0.0,
        "muscle_groups": "",
        "average_accuracy": 0.0,
        "last_activity": generated_at,
    }
    return joined.withColumns(
        {
            **{name: coalesce(name, lit(value)) for name, value in defaults.items()},
            "report_generated_at": generated_at,
            "has_data": has_data,
            "message": when(~has_data, message),
        }
    ).selectExpr(*USER_REPORT.names)
