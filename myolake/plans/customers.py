"""Jobs for customer history, duplicate detection and data erasure."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from myolake import tables
from myolake.batch.erasure import ErasureTarget, get_deleted_customers, erase_customers
from myolake.batch.upkeep import (
    read_current_objects,
    has_working_bucket,
    sync_working_bucket,
)
from myolake.operators.dimension import (
    get_current_versions,
    join_signals_as_of,
    build_validity_periods,
)
from myolake.operators.duplicates import build_contact_groups, find_probable_duplicates
from myolake.plans import DEFAULT_AS_OF
from myolake.sources.inputs import read_table
from myolake.sources.warehouse import Warehouse


def compact_customer_dim(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compact the version log to the latest version per customer, retaining tombstones."""
    compacted = Warehouse(spark, output_dir).table(tables.COMPACTED_CUSTOMERS)
    versions = read_table(spark, data_dir, "customer_versions")
    compacted.replace(get_current_versions(versions, versions_dropped=count("*") - 1))
    return compacted.read()


def customer_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 customer history with validity periods from the version log."""
    history = Warehouse(spark, output_dir).table(tables.CUSTOMER_HISTORY)
    history.replace(
        build_validity_periods(read_table(spark, data_dir, "customer_versions"))
    )
    return history.read()


def signals_with_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each signal to the customer's attributes as of the signal's event time."""
    signals = read_table(spark, data_dir, "emg_signals")
    return join_signals_as_of(
        signals.select("user_id", "signal_time", "muscle_group", "signal_amplitude"),
        read_table(spark, data_dir, "customer_versions"),
        ("age", "gender", "country"),
    )


def link_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group CRM records by shared email or phone to link a user's history across duplicates."""
    customers = read_table(spark, data_dir, "crm_customers")
    return build_contact_groups(customers, read_table(spark, data_dir, "emg_signals"))


def match_similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match CRM records, allowing for misspelt names and changed addresses or contacts."""
    return find_probable_duplicates(read_table(spark, data_dir, "crm_customers"))


def match_clinic_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find probable duplicates in the union of CRM customers and new clinic registrations."""
    customers = read_table(spark, data_dir, "crm_customers")
    registrations = read_table(spark, data_dir, "clinic_registrations")
    return find_probable_duplicates(
        customers.union(registrations.join(customers, "id", "anti"))
    )


def erase_deleted_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    bucket_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Copy signals, daily rows and reports without deleted customers; return an erasure receipt.

    Also delete their reports from the working bucket if `bucket_dir` is set or report jobs have
    run in the same output directory.
    """
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table
    versions = read_table(spark, data_dir, "customer_versions")
    receipt = erase_customers(
        versions,
        ErasureTarget(
            read_table(spark, data_dir, "emg_signals"), table(tables.RETAINED_SIGNALS)
        ),
        ErasureTarget(
            read_table(spark, data_dir, "daily_reports"),
            table(tables.RETAINED_DAILY_REPORTS),
        ),
        ErasureTarget(
            read_current_objects(spark, data_dir, output_dir),
            table(tables.RETAINED_OBJECTS),
        ),
    )
    if bucket_dir or has_working_bucket(warehouse):
        sync_working_bucket(warehouse, data_dir, bucket_dir).erase(
            get_deleted_customers(versions), as_of
        )
    return receipt
