"""Jobs for CSV loading, streaming ingestion, clustering and export."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from myolake import tables
from myolake.batch.loading import load_customer_files, load_signal_files
from myolake.operators.csv_rows import (
    validate_customer_records,
    validate_signal_lines,
    coerce_signal_lines,
    summarize_ingestion,
    summarize_rejected_files,
)
from myolake.operators.mart import as_users
from myolake.schemas import CUSTOMER, SIGNAL
from myolake.sources.csv_files import (
    relativize_file_names,
    read_customer_records,
    read_handoff,
    write_handoff,
)
from myolake.sources.inputs import read_table
from myolake.sources.warehouse import Warehouse
from myolake.streaming.runner import StreamRunner, await_completion
from myolake.streaming.signals import append_distinct, ingest_lines


def load_customers_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load CRM exports into the customer table, rejecting any file with an invalid record."""
    warehouse = Warehouse(spark, output_dir)
    customers = warehouse.table(tables.LOADED_CUSTOMERS)
    records = read_table(spark, data_dir, "customer_csv_records")
    load_customer_files(
        records, customers, warehouse.table(tables.REJECTED_CUSTOMER_FILES)
    )
    return customers.read().select(*CUSTOMER.names)


def customer_csv_violations(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """List the validation rules each CRM export record violates, so rejected files can be fixed.

    If `folder` is set, validate its CSV files instead of the staged records and report file
    paths relative to it.
    """
    if folder:
        records = relativize_file_names(read_customer_records(spark, folder), folder)
    else:
        records = read_table(spark, data_dir, "customer_csv_records")
    validated = validate_customer_records(records)
    return validated.select(
        "file_name", "record_no", explode("broken_rules").alias("rule_name")
    )


def load_telemetry_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Append telemetry files to the signal table, rejecting any file with an invalid line."""
    warehouse = Warehouse(spark, output_dir)
    signals = warehouse.table(tables.LOADED_SIGNALS)
    lines = read_table(spark, data_dir, "signal_csv_lines")
    load_signal_files(lines, signals, warehouse.table(tables.REJECTED_SIGNAL_FILES))
    return signals.read().select(*SIGNAL.names)


def refused_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the strict customer and signal loads, listing the files they would reject and why."""
    customer_records = validate_customer_records(
        read_table(spark, data_dir, "customer_csv_records")
    )
    signal_lines = validate_signal_lines(
        read_table(spark, data_dir, "signal_csv_lines")
    )
    return (
        summarize_rejected_files(customer_records)
        .selectExpr("'customers' AS feed", "*")
        .union(
            summarize_rejected_files(signal_lines).selectExpr("'signals' AS feed", "*")
        )
    )


def coerce_telemetry_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse telemetry lines permissively, coercing values where possible and dropping no rows."""
    return coerce_signal_lines(read_table(spark, data_dir, "signal_csv_lines"))


def ingest_signal_files_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Ingest incoming telemetry files, quarantine invalid lines and return a per-file summary."""
    warehouse = Warehouse(spark, output_dir)
    signals = warehouse.table(tables.INGESTED_SIGNALS)
    quarantine = warehouse.table(tables.QUARANTINED_LINES)
    inbox = warehouse.inbox(
        "ingest", data_dir, "signal_csv_lines", ("file_name", "raw_line")
    )
    runner = StreamRunner(warehouse.checkpoint("ingest"))
    for batch in inbox.deliveries(every):
        await_completion(ingest_lines(batch.stream(), signals, quarantine, runner))
    return summarize_ingestion(signals.read(), quarantine.read())


def dedupe_signals_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Deduplicate the telemetry stream so that retries do not inflate signal counts."""
    warehouse = Warehouse(spark, output_dir)
    deduplicated = warehouse.table(tables.DISTINCT_SIGNALS)
    inbox = warehouse.inbox("dedupe", data_dir, "emg_signals", SIGNAL.names)
    runner = StreamRunner(warehouse.checkpoint("dedupe"))
    for batch in inbox.deliveries(every):
        await_completion(append_distinct(batch.stream(), deduplicated, runner))
    return deduplicated.read().select(*SIGNAL.names)


def cluster_signals_by_user(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Cluster telemetry by user, prosthesis and time to speed up single-user queries."""
    clustered = Warehouse(spark, output_dir).table(tables.CLUSTERED_SIGNALS)
    clustered.replace(read_table(spark, data_dir, "emg_signals"))
    return clustered.read()


def csv_handoff_roundtrip(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export customers and their last signal time to CSV, then read it back as a consumer would."""
    signals = read_table(spark, data_dir, "emg_signals")
    last_seen = signals.groupBy("user_id").agg(
        F.max("signal_time").alias("last_signal_time")
    )
    customers = as_users(read_table(spark, data_dir, "crm_customers"))
    users = customers.join(last_seen, "user_id", "left")
    folder = Warehouse(spark, output_dir).new_path("handoffs")
    write_handoff(users, folder)
    return read_handoff(spark, folder, users.schema)
