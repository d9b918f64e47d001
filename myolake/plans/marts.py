"""Jobs that build the activity mart and the usage summary."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from myolake import tables
from myolake.batch.marts import merge_into_totals, rebuild_mart
from myolake.operators.dimension import get_live_customers
from myolake.operators.mart import STATISTICS, as_users, user_totals, with_statistics
from myolake.operators.signal_totals import MEASUREMENTS
from myolake.operators.summary import USAGE_INPUTS, usage_by_user, user_summary
from myolake.plans import DEFAULT_AS_OF
from myolake.plans.loads import load_customers_csv, load_telemetry_csv
from myolake.sources.inputs import read_table
from myolake.sources.warehouse import Warehouse
from myolake.streaming.runner import StreamRunner, await_completion
from myolake.streaming.usage import maintain_usage, merge_into_usage


def activity_mart_nightly(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart with each CRM customer's lifetime signal statistics and muscle histogram."""
    mart = Warehouse(spark, output_dir).table(tables.ACTIVITY_MART)
    customers = read_table(spark, data_dir, "crm_customers")
    rebuild_mart(customers, read_table(spark, data_dir, "emg_signals"), mart)
    return mart.read()


def incremental_mart_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Incrementally update the mart's statistics from the last day's loads.

    Only signals not yet in the stored totals are merged, starting with any loaded before that day.
    `new_rows` counts each customer's signals in the last day's loads.
    """
    warehouse = Warehouse(spark, output_dir)
    cutoff = as_of - timedelta(days=1)
    totals = warehouse.table(tables.MART_TOTALS)
    columns = ("user_id", *MEASUREMENTS, "loaded_at")
    inbox = warehouse.inbox("mart", data_dir, "emg_signals", columns, cut=cutoff)
    for delivery in inbox.deliveries():
        for signals, progress in delivery.around_cut("loaded_at"):
            merge_into_totals(signals, totals, progress)

    users = as_users(read_table(spark, data_dir, "crm_customers"))
    recent_signals = read_table(spark, data_dir, "emg_signals").filter(
        col("loaded_at") >= cutoff
    )
    new_row_counts = user_totals(recent_signals).selectExpr(
        "user_id", "signal_count AS new_rows"
    )
    mart = with_statistics(users, totals.read()).select("user_id", *STATISTICS)
    return mart.join(new_row_counts, "user_id", "left").fillna({"new_rows": 0})


def files_to_mart(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Union landed customer and signal files with the existing tables and rebuild the statistics.

    Customers whose id is not yet in the CRM are flagged `is_new`; otherwise the CRM record is used.
    """
    warehouse = Warehouse(spark, output_dir)
    landed_customers = load_customers_csv(spark, data_dir, output_dir=warehouse.root)
    landed_signals = load_telemetry_csv(spark, data_dir, output_dir=warehouse.root)

    existing = as_users(read_table(spark, data_dir, "crm_customers"))
    new = as_users(landed_customers).join(existing, "user_id", "anti")
    users = existing.withColumn("is_new", lit(False)).union(
        new.withColumn("is_new", lit(True))
    )
    signals = (
        read_table(spark, data_dir, "emg_signals")
        .drop("loaded_at")
        .union(landed_signals)
    )

    mart = warehouse.table(tables.LANDED_MART)
    mart.replace(with_statistics(users.fillna(""), user_totals(signals)))
    return mart.read()


def user_summary_backfill(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Backfill the usage summary for every non-deleted customer from the full signal history."""
    summary = Warehouse(spark, output_dir).table(tables.USER_SUMMARY)
    customers = get_live_customers(read_table(spark, data_dir, "customer_versions"))
    usage = usage_by_user(read_table(spark, data_dir, "emg_signals"))
    summary.replace(user_summary(usage, customers))
    return summary.read()


def maintain_user_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain the usage summary: backfill all but the last 31 days, then stream the rest."""
    warehouse = Warehouse(spark, output_dir)
    usage_table = warehouse.table(tables.USER_USAGE)
    columns = (*USAGE_INPUTS, "loaded_at")
    cutoff = as_of - timedelta(days=31)
    inbox = warehouse.inbox("usage", data_dir, "emg_signals", columns, cut=cutoff)
    runner = StreamRunner(warehouse.checkpoint("usage"))
    for delivery in inbox.deliveries(every):
        is_backfill = delivery.before_cut("loaded_at")
        merge_into_usage(
            delivery.rows().filter(is_backfill), usage_table, delivery.progress
        )
        await_completion(
            maintain_usage(delivery.stream().filter(~is_backfill), usage_table, runner)
        )
    customers = get_live_customers(read_table(spark, data_dir, "customer_versions"))
    return user_summary(usage_table.read(), customers)
