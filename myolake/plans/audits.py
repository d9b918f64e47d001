"""Data quality checks for the tables and their upstream feeds."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from myolake.operators.dimension import find_dimension_drift
from myolake.operators.quality import (
    any_outside_uint32,
    any_null,
    any_too_long,
    summarize_arrival_delays,
    summarize_change_arrivals,
    count_key_violations,
    count_violations,
    compare_daily_feed,
    find_label_variants,
    find_orphan_users,
)
from myolake.operators.skew import find_hot_keys
from myolake.schemas import CUSTOMER_TEXT_LIMITS
from myolake.sources.catalog import count_tables, describe_tables
from myolake.sources.inputs import read_table

_UNSIGNED_COLUMNS = {
    "customer_versions": ("id",),
    "emg_signals": ("user_id", "signal_frequency", "signal_duration"),
    "daily_reports": ("user_id", "total_signals", "session_count"),
}
_REPORTING_TABLES = ("customer_versions", "daily_reports", "retired_reports")


def table_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each table's key, length, not-null and range constraints."""
    customers = read_table(spark, data_dir, "crm_customers")
    violation_counts = [
        count_key_violations(customers, "crm_customers", "id"),
        count_violations(
            customers, "crm_customers", length=any_too_long(CUSTOMER_TEXT_LIMITS)
        ),
    ]
    for table_name, unsigned_columns in _UNSIGNED_COLUMNS.items():
        df = read_table(spark, data_dir, table_name)
        rules = {
            "not_null": any_null(df.columns),
            "unsigned": any_outside_uint32(unsigned_columns),
        }
        violation_counts.append(count_violations(df, table_name, **rules))
    return reduce(DataFrame.unionByName, violation_counts)


def table_row_counts(
    spark: SparkSession, data_dir: str, *, names: tuple[str, ...] = _REPORTING_TABLES
) -> DataFrame:
    """Count the rows in each reporting table. A failure on one table does not stop the others."""
    return count_tables(spark, data_dir, names)


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables in an input or output directory with their schemas, row and null counts."""
    return describe_tables(spark, data_dir)


def crm_dimension_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drift between the CDC-maintained customer dimension and the CRM table."""
    customers = read_table(spark, data_dir, "crm_customers")
    return find_dimension_drift(
        customers, read_table(spark, data_dir, "customer_versions")
    )


def orphan_signal_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize signals excluded from the mart or summary because no customer matches them."""
    return find_orphan_users(
        read_table(spark, data_dir, "emg_signals"),
        read_table(spark, data_dir, "crm_customers"),
        read_table(spark, data_dir, "customer_versions"),
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile signal arrival delays by load date and count the daily rows that late data affects."""
    return summarize_arrival_delays(read_table(spark, data_dir, "emg_signals"))


def change_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count in-order, out-of-order and duplicate customer change events per day."""
    return summarize_change_arrivals(read_table(spark, data_dir, "customer_versions"))


def daily_feed_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the signal counts in the daily reports against the raw signals, by date."""
    daily_reports = read_table(spark, data_dir, "daily_reports")
    return compare_daily_feed(daily_reports, read_table(spark, data_dir, "emg_signals"))


def signal_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split a muscle or prosthesis type into separate report groups."""
    return find_label_variants(read_table(spark, data_dir, "emg_signals"))


def approx_heavy_users(
    spark: SparkSession, data_dir: str, *, one_in: int = 500
) -> DataFrame:
    """Find heavy hitters: users who account for at least `1 / one_in` of the signals.

    Counting a single column is as cheap as building a sketch, so the estimates are exact.
    """
    signals = read_table(spark, data_dir, "emg_signals").filter("user_id IS NOT NULL")
    hot_keys = find_hot_keys(signals, ["user_id"], one_in)
    return hot_keys.toDF("user_id", "estimated_signals", "all_signals")
