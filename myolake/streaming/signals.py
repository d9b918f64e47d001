"""Streaming telemetry ingestion, enrichment and deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from myolake.functions.times import utc_date
from myolake.operators.csv_rows import validate_signal_lines
from myolake.operators.dimension import enrich_signals, drop_deleted
from myolake.operators.skew import count_by_key
from myolake.schemas import SIGNAL
from myolake.session import materialize
from myolake.sources.table import KeyedTable, Progress, Table
from myolake.streaming.runner import StreamRunner, quarantine_invalid_rows


def ingest_lines(
    lines: DataFrame, signals: Table, quarantine: Table, runner: StreamRunner
) -> StreamingQuery:
    """Append valid telemetry lines to `signals`, and invalid ones to `quarantine` with a reason."""

    def append_batch(batch: DataFrame, progress: Progress) -> None:
        signals.append(quarantine_invalid_rows(batch, quarantine, progress), progress)

    signals.create()
    quarantine.create()
    return runner.for_each_batch(validate_signal_lines(lines), append_batch)


def append_enriched(
    signals: DataFrame, dimension: KeyedTable, target: Table, runner: StreamRunner
) -> StreamingQuery:
    """Append non-deleted customers' signals, enriched with their profile at processing time.

    Only the batch's users are looked up, so the join scales with the batch, not the dimension.
    The per-user counts are used both for that lookup and to detect skewed keys.
    """

    def append_batch(batch: DataFrame, progress: Progress) -> None:
        if not target.has_reached(progress):
            counts = materialize(count_by_key(batch, ["user_id"]))
            customers = dimension.lookup(counts.selectExpr("user_id AS id"))
            target.append(
                enrich_signals(batch, drop_deleted(customers), counts), progress
            )

    target.create()
    return runner.for_each_batch(signals.select(*SIGNAL.names), append_batch)


def append_distinct(
    signals: DataFrame, target: Table, runner: StreamRunner
) -> StreamingQuery:
    """Append deduplicated signals to `target`, no matter how late a duplicate arrives.

    Batches are deduplicated against the table itself. Spark's `dropDuplicates` would keep a copy
    of every signal in the state store indefinitely, and would send all duplicates of a heavily
    repeated signal to a single task.
    """

    def append_batch(batch: DataFrame, progress: Progress) -> None:
        if not target.has_reached(progress):
            target.append(get_new_rows(batch, target), progress)

    target.create()
    with_date = signals.select(
        *SIGNAL.names, utc_date("signal_time").alias("signal_date")
    )
    return runner.for_each_batch(with_date, append_batch)


def get_new_rows(df: DataFrame, table: Table) -> DataFrame:
    """Return the distinct rows of `df` not in `table`, reading only the matching days and users."""
    existing = table.read_near(df).selectExpr(*df.columns, "true AS _seen")
    candidates = df.selectExpr("*", "false AS _seen").union(existing)
    deduplicated = candidates.groupBy(*df.columns).agg(expr("bool_or(_seen) AS _seen"))
    return deduplicated.filter("NOT _seen").drop("_seen")
