"""Streaming jobs that load the CRM's change feed into the customer dimension."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from myolake.operators.changes import route_envelopes
from myolake.operators.dimension import VERSION_ORDER_COLUMNS
from myolake.sources.table import KeyedTable, Progress, Table
from myolake.streaming.runner import StreamRunner, quarantine_invalid_rows

_FEED_POSITION_COLUMNS = ("message_id", "line_no")


def capture_changes(
    envelopes: DataFrame, output_dir: str, runner: StreamRunner
) -> StreamingQuery:
    """Write unwrapped changes and quarantined records to `output_dir/topic=<name>`."""
    return runner.append_to(route_envelopes(envelopes), output_dir, "topic")


def append_versions(
    changes: DataFrame, versions: Table, quarantine: Table, runner: StreamRunner
) -> StreamingQuery:
    """Append decoded `changes` to the version log, and quarantine those with a `reason`."""

    def append_batch(batch: DataFrame, progress: Progress) -> None:
        versions.append(quarantine_invalid_rows(batch, quarantine, progress), progress)

    versions.create()
    quarantine.create()
    return runner.for_each_batch(changes, append_batch)


def merge_into_dimension(
    versions: DataFrame, dimension: KeyedTable, progress: Progress
) -> None:
    """Upsert the latest version of each ID into `dimension`, regardless of arrival order.

    Deleted IDs are kept as tombstones so that a late update cannot restore them. Ties go to the
    later feed position, and versions from the feed outrank those without a `message_id`.
    """
    missing_cols = {
        name: lit(None)
        for name in _FEED_POSITION_COLUMNS
        if name not in versions.columns
    }
    order_by = [*VERSION_ORDER_COLUMNS, *_FEED_POSITION_COLUMNS]
    dimension.keep_greatest(versions.withColumns(missing_cols), order_by, progress)


def maintain_customer_dimension(
    changes: DataFrame, dimension: KeyedTable, quarantine: Table, runner: StreamRunner
) -> StreamingQuery:
    """Merge decoded `changes` into the dimension, and quarantine those with a `reason`."""

    def merge_batch(batch: DataFrame, progress: Progress) -> None:
        merge_into_dimension(
            quarantine_invalid_rows(batch, quarantine, progress), dimension, progress
        )

    dimension.create()
    quarantine.create()
    return runner.for_each_batch(changes, merge_batch)
