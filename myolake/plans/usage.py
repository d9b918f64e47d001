"""Jobs that measure adherence and usage across customers, segments and time."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from myolake.operators.usage import (
    approx_count_active_users,
    compute_rolling_weeks,
    compute_segment_totals,
    find_inactive_customers,
    compute_streaks,
    get_top_users,
    compute_weekly_retention,
)
from myolake.plans import DEFAULT_AS_OF
from myolake.sources.inputs import read_table


def lapsed_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    silent_days: int = 14
) -> DataFrame:
    """List the customers who never used their prosthesis or have stopped, for follow-up."""
    customers = read_table(spark, data_dir, "crm_customers")
    signals = read_table(spark, data_dir, "emg_signals")
    return find_inactive_customers(
        customers, signals, as_of, timedelta(days=silent_days)
    )


def usage_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage by country, age band and prosthesis type, with all subtotals (a cube)."""
    customers = read_table(spark, data_dir, "crm_customers")
    return compute_segment_totals(customers, read_table(spark, data_dir, "emg_signals"))


def top_users_by_country(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """List the customers with the most usage time in each country."""
    customers = read_table(spark, data_dir, "crm_customers")
    return get_top_users(customers, read_table(spark, data_dir, "emg_signals"), top)


def rolling_weekly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's rolling seven-day usage with the preceding seven days."""
    return compute_rolling_weeks(read_table(spark, data_dir, "emg_signals"))


def usage_streaks(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Measure adherence as each user's longest and current streak of consecutive active days."""
    return compute_streaks(read_table(spark, data_dir, "emg_signals"), as_of)


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for user cohorts defined by the week of their first signal."""
    return compute_weekly_retention(read_table(spark, data_dir, "emg_signals"))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 1-day, 7-day and 28-day active user counts from one sketch per day."""
    return approx_count_active_users(read_table(spark, data_dir, "emg_signals"))
