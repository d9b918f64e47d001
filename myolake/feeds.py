"""Ingestion feeds for the CRM, landed files, the CDC topic and the report bucket.

Each feed maintains one input table in `data_dir`, where the jobs in `myolake.plans` read it.
Feeds are safe to rerun after a failure and return a summary of the rejected or loaded data.
Only one feed may write to a table at a time.
"""

import json
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit

from myolake import tables
from myolake.batch.loading import (
    append_daily_rows,
    load_customer_files,
    load_signal_files,
)
from myolake.operators.changes import CUSTOMER_TOPIC, versions_from_messages
from myolake.schemas import DAILY_DELIVERY
from myolake.session import materialize
from myolake.sources import csv_files
from myolake.sources.bucket import scan_bucket
from myolake.sources.catalog import count_tables
from myolake.sources.database import read_customers
from myolake.sources.filesystem import Folder
from myolake.sources.table import Progress, Table, TableSpec
from myolake.sources.topics import to_messages, read_topic
from myolake.sources.warehouse import Warehouse
from myolake.streaming.customers import append_versions
from myolake.streaming.runner import StreamRunner
from myolake.streaming.signals import ingest_lines


def extract_crm(
    spark: SparkSession,
    data_dir: str,
    url: str,
    *,
    table: str = "customers",
    connections: int = 8,
    settings_file: str | None = None,
) -> DataFrame:
    """Overwrite `crm_customers` with the CRM table, read over parallel JDBC connections."""
    customers = read_customers(
        spark, url, table, connections, _read_settings(settings_file)
    )
    target = _get_target_table(spark, data_dir, tables.FEED_CUSTOMERS)
    # Materialize first: sorting the table samples the rows, which would read the database twice.
    target.replace(materialize(customers).withColumn("file_name", lit(None)))
    return count_tables(spark, data_dir, [target.spec.name])


def load_crm_exports(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Append a folder's new CSV exports to `crm_customers`, and return the rejected files."""
    rejected = Warehouse(spark, data_dir).table(tables.REJECTED_CUSTOMER_FILES)
    records = csv_files.read_customer_records(spark, folder)
    load_customer_files(
        records, _get_target_table(spark, data_dir, tables.FEED_CUSTOMERS), rejected
    )
    return rejected.read()


def load_uploads(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Append a folder's new telemetry files to `emg_signals`, and return the rejected files."""
    rejected = Warehouse(spark, data_dir).table(tables.REJECTED_SIGNAL_FILES)
    lines = csv_files.read_signal_lines(spark, folder)
    timestamped = lines.withColumn("loaded_at", lit(datetime.now(UTC)))
    load_signal_files(
        timestamped, _get_target_table(spark, data_dir, tables.FEED_SIGNALS), rejected
    )
    return rejected.read()


def watch_uploads(
    spark: SparkSession, data_dir: str, folder: str, *, every: timedelta | None = None
) -> DataFrame:
    """Stream incoming telemetry files into `emg_signals`, and count the quarantined lines."""
    warehouse = Warehouse(spark, data_dir)
    quarantine = warehouse.table(tables.QUARANTINED_LINES)
    ingest_lines(
        csv_files.stream_signal_lines(spark, folder).withColumn(
            "loaded_at", current_timestamp()
        ),
        _get_target_table(spark, data_dir, tables.FEED_SIGNALS),
        quarantine,
        StreamRunner(warehouse.checkpoint("uploads"), every),
    ).awaitTermination()
    return quarantine.read().groupBy("reason").count()


def follow_customer_topic(
    spark: SparkSession,
    data_dir: str,
    brokers: str,
    *,
    topic: str = CUSTOMER_TOPIC,
    every: timedelta | None = None,
    settings_file: str | None = None,
) -> DataFrame:
    """Stream Kafka CDC events into `customer_versions`, and count the quarantined lines."""
    warehouse = Warehouse(spark, data_dir)
    quarantine = warehouse.table(tables.UNCONSUMED_LINES)
    records = read_topic(spark, brokers, topic, **_read_settings(settings_file))
    append_versions(
        versions_from_messages(to_messages(records)),
        _get_target_table(spark, data_dir, tables.FEED_CUSTOMER_VERSIONS),
        quarantine,
        StreamRunner(warehouse.checkpoint(topic), every),
    ).awaitTermination()
    return quarantine.read().groupBy("reason").count()


def append_daily_delivery(
    spark: SparkSession, data_dir: str, folder: str, number: int
) -> DataFrame:
    """Append a Parquet delivery of the daily feed to `daily_reports` with the current timestamp.

    Each delivery `number` is appended only once, even if deliveries arrive out of order.
    """
    target = _get_target_table(spark, data_dir, tables.FEED_DAILY_REPORTS)
    rows = spark.read.parquet(folder).select(*DAILY_DELIVERY.names)
    append_daily_rows(
        rows, target, datetime.now(UTC), Progress(f"delivery {number}", 0)
    )
    return count_tables(spark, data_dir, [target.spec.name])


def import_report_bucket(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Replace `stored_reports` by the files of an existing report bucket."""
    target = _get_target_table(spark, data_dir, tables.FEED_STORED_REPORTS)
    target.replace(scan_bucket(spark, folder))
    return count_tables(spark, data_dir, [target.spec.name])


def _get_target_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> Table:
    if Folder(spark, data_dir).has(f"{spec.name}.parquet"):
        raise FileExistsError(
            f"{data_dir} has {spec.name}.parquet, which the feed would hide."
        )
    return Warehouse(spark, data_dir).table(spec)


def _read_settings(path: str | None) -> dict[str, str]:
    """Read connection settings from a JSON file to keep passwords off the command line."""
    if path is None:
        return {}
    with open(path, encoding="utf-8") as file:
        return json.load(file)
