"""CRM change data capture (CDC) jobs, from raw envelopes to the customer dimension."""

from collections.abc import Callable, Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from myolake import tables
from myolake.operators.changes import (
    ROUTED_CHANGE_SCHEMA,
    dead_letter_topic,
    versions_from_envelopes,
    versions_from_messages,
)
from myolake.operators.dimension import drop_deleted
from myolake.operators.orders import get_current_orders, compute_order_totals
from myolake.schemas import CUSTOMER_VERSION, SIGNAL
from myolake.sources.inbox import FileBatch, Inbox, poll_ticks
from myolake.sources.inputs import read_table
from myolake.sources.warehouse import Warehouse
from myolake.streaming.customers import (
    append_versions,
    capture_changes,
    maintain_customer_dimension,
    merge_into_dimension,
)
from myolake.streaming.runner import StreamRunner, await_completion
from myolake.streaming.signals import append_enriched


def capture_changes_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Route CDC events to one topic per table, as flattened rows with a delete marker."""
    warehouse = Warehouse(spark, output_dir)
    topics_dir = warehouse.path("topics")
    runner = StreamRunner(warehouse.checkpoint("capture"))
    for batch in warehouse.inbox("capture", data_dir, "change_envelopes").deliveries(
        every
    ):
        await_completion(capture_changes(batch.stream(), topics_dir, runner))
    routed = (
        spark.read.schema(ROUTED_CHANGE_SCHEMA)
        .parquet(topics_dir)
        .select(*ROUTED_CHANGE_SCHEMA.names)
    )
    return routed.filter(col("topic") != dead_letter_topic())


def consume_customer_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Decode the customer topic into a log of typed versions, quarantining invalid lines."""
    warehouse = Warehouse(spark, output_dir)
    versions = warehouse.table(tables.CONSUMED_VERSIONS)
    quarantine = warehouse.table(tables.UNCONSUMED_LINES)
    runner = StreamRunner(warehouse.checkpoint("consume"))
    for batch in warehouse.inbox("consume", data_dir, "customer_messages").deliveries(
        every
    ):
        changes = versions_from_messages(batch.stream())
        await_completion(append_versions(changes, versions, quarantine, runner))
    return versions.read()


def maintain_customer_dim(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Upsert customer messages into the dimension, retaining tombstones (`is_deleted` = 1)."""
    warehouse = Warehouse(spark, output_dir)
    inbox = warehouse.inbox("messages", data_dir, "customer_messages")
    return _consume_changes(inbox, versions_from_messages, data_dir, warehouse, every)


def envelopes_to_dimension_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Upsert CDC envelopes directly into the dimension and return the non-deleted customers."""
    warehouse = Warehouse(spark, output_dir)
    inbox = warehouse.inbox("envelopes", data_dir, "change_envelopes")
    dimension = _consume_changes(
        inbox, versions_from_envelopes, data_dir, warehouse, every
    )
    return drop_deleted(dimension)


def enrich_signals_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Enrich each incoming signal with the customer's current attributes."""
    warehouse = Warehouse(spark, output_dir)
    dimension = warehouse.table(tables.CUSTOMER_DIMENSION)
    enriched = warehouse.table(tables.ENRICHED_SIGNALS)
    inbox = warehouse.inbox("enrich", data_dir, "emg_signals", SIGNAL.names)
    runner = StreamRunner(warehouse.checkpoint("enrich"))
    for batch in _poll_after_version_merge(inbox, data_dir, warehouse, every):
        await_completion(append_enriched(batch.stream(), dimension, enriched, runner))
    return enriched.read()


def customer_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order totals by customer and status, using each order's latest CDC event."""
    return compute_order_totals(
        get_current_orders(read_table(spark, data_dir, "change_envelopes"))
    )


def _consume_changes(
    inbox: Inbox,
    decode: Callable[[DataFrame], DataFrame],
    data_dir: str,
    warehouse: Warehouse,
    every: timedelta | None,
) -> DataFrame:
    dimension = warehouse.table(tables.CUSTOMER_DIMENSION)
    quarantine = warehouse.table(tables.QUARANTINED_CHANGES)
    for batch in _poll_after_version_merge(inbox, data_dir, warehouse, every):
        runner = StreamRunner(warehouse.checkpoint(batch.reader))
        await_completion(
            maintain_customer_dimension(
                decode(batch.stream()), dimension, quarantine, runner
            )
        )
    return dimension.read().select(*CUSTOMER_VERSION.names)


def _poll_after_version_merge(
    inbox: Inbox, data_dir: str, warehouse: Warehouse, every: timedelta | None
) -> Iterator[FileBatch]:
    """Yield `inbox` batches, merging new version log files into the dimension before each poll."""
    dimension = warehouse.table(tables.CUSTOMER_DIMENSION)
    version_log = warehouse.inbox(
        "version_log", data_dir, "customer_versions", repeats_harmless=True
    )
    for _ in poll_ticks(every):
        for batch in version_log.deliveries():
            merge_into_dimension(batch.rows(), dimension, batch.progress)
        yield from inbox.deliveries()
