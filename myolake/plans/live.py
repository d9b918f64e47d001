"""The real-time pipeline as a single long-running job."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from myolake import tables
from myolake.batch.loading import load_signal_files
from myolake.operators.changes import versions_from_messages
from myolake.operators.dimension import drop_deleted
from myolake.operators.mart import STATISTICS
from myolake.operators.summary import USAGE_INPUTS, user_summary
from myolake.sources.filesystem import Folder
from myolake.sources.inbox import poll_ticks
from myolake.sources.inputs import read_table
from myolake.sources.warehouse import Warehouse
from myolake.streaming.customers import append_versions, merge_into_dimension
from myolake.streaming.runner import StreamRunner, await_completion
from myolake.streaming.usage import merge_into_usage

_LOAD_BATCHES = 3


def feeds_to_summary_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Ingest signal files and customer messages, and incrementally update the user summary.

    The ingested `emg_signals` and `customer_versions` tables in the output directory extend the
    input tables of the same names. The summary processes each commit once and never rereads signals.
    """
    warehouse = Warehouse(spark, output_dir)
    if Folder(spark, warehouse.root).absolute() == Folder(spark, data_dir).absolute():
        raise ValueError(
            "The fed tables would hide the input tables. Name another output folder."
        )
    ingestor = _FeedIngestor(warehouse, data_dir)
    updater = _SummaryUpdater(warehouse, data_dir)
    for _ in poll_ticks(every):
        ingestor.catch_up()
        updater.catch_up()
    return updater.read().select("user_id", "name", "country", *STATISTICS)


class _FeedIngestor:
    """Appends fully valid files and decoded messages, and quarantines invalid input."""

    def __init__(self, warehouse: Warehouse, data_dir: str):
        self._warehouse = warehouse
        self._data_dir = data_dir
        self._lines = warehouse.inbox(
            "lines", data_dir, "signal_csv_lines", repeats_harmless=True
        )
        self._messages = warehouse.inbox("fed_messages", data_dir, "customer_messages")

    def catch_up(self) -> None:
        table = self._warehouse.table
        for _ in self._lines.deliveries():
            # Validating a file requires all of its lines, so a new batch only triggers the load.
            lines = read_table(
                self._warehouse.spark, self._data_dir, "signal_csv_lines"
            )
            rejected = table(tables.REJECTED_SIGNAL_FILES)
            load_signal_files(
                lines, table(tables.UPLOADED_SIGNALS), rejected, _LOAD_BATCHES
            )
        for batch in self._messages.deliveries():
            changes = versions_from_messages(batch.stream())
            versions = table(tables.FEED_CUSTOMER_VERSIONS)
            quarantine = table(tables.UNCONSUMED_LINES)
            runner = StreamRunner(self._warehouse.checkpoint(batch.reader))
            await_completion(append_versions(changes, versions, quarantine, runner))


class _SummaryUpdater:
    """Incrementally updates the usage and dimension tables from the input and ingested tables."""

    def __init__(self, warehouse: Warehouse, data_dir: str):
        inbox = warehouse.inbox
        ingested_dir = warehouse.root
        self._usage = warehouse.table(tables.LIVE_USAGE)
        self._dimension = warehouse.table(tables.LIVE_DIMENSION)
        self._signals = (
            inbox("past_signals", data_dir, "emg_signals", USAGE_INPUTS),
            inbox("fed_signals", ingested_dir, "emg_signals", USAGE_INPUTS),
        )
        self._versions = (
            inbox(
                "past_versions", data_dir, "customer_versions", repeats_harmless=True
            ),
            inbox(
                "fed_versions",
                ingested_dir,
                "customer_versions",
                tables.FEED_CUSTOMER_VERSIONS.schema,
            ),
        )

    def catch_up(self) -> None:
        for inbox in self._signals:
            for batch in inbox.deliveries():
                merge_into_usage(batch.rows(), self._usage, batch.progress)
        for inbox in self._versions:
            for batch in inbox.deliveries():
                merge_into_dimension(batch.rows(), self._dimension, batch.progress)

    def read(self) -> DataFrame:
        return user_summary(self._usage.read(), drop_deleted(self._dimension.read()))
