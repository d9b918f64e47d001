"""Streaming updates to per-user tables: usage, sessions, daily reports and report metrics."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from myolake.batch.marts import merge_into_days
from myolake.operators.reports import get_latest_metrics
from myolake.operators.sessions import (
    SESSION_GAP,
    merge_partial_sessions,
    build_partial_sessions,
)
from myolake.operators.summary import add_usage, usage_by_user
from myolake.sources.table import KeyedTable, Progress
from myolake.streaming.runner import StreamRunner


def merge_into_usage(signals: DataFrame, usage: KeyedTable, progress: Progress) -> None:
    """Merge `signals` into the stored per-user sums and counts, once per `progress`."""
    usage.merge(usage_by_user(signals), add_usage, progress)


def maintain_usage(
    signals: DataFrame, usage: KeyedTable, runner: StreamRunner
) -> StreamingQuery:
    """Merge each batch into the stored per-user sums and counts.

    The table holds no customer data. `user_summary` joins customers at read time, so signals from
    a user who becomes a customer later are still counted.
    """

    def merge_batch(batch: DataFrame, progress: Progress) -> None:
        merge_into_usage(batch, usage, progress)

    usage.create()
    return runner.for_each_batch(signals, merge_batch)


def maintain_sessions(
    signals: DataFrame,
    sessions: KeyedTable,
    runner: StreamRunner,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain the session table, extending or merging sessions when late signals arrive.

    The table is keyed by user and day, so an upsert replaces all of that user's sessions for the
    day and leaves no stale rows.
    """

    def merge_sessions(existing: DataFrame, partial_sessions: DataFrame) -> DataFrame:
        return merge_partial_sessions(existing.unionByName(partial_sessions), gap)

    def merge_batch(batch: DataFrame, progress: Progress) -> None:
        sessions.merge(build_partial_sessions(batch, gap), merge_sessions, progress)

    sessions.create()
    return runner.for_each_batch(signals, merge_batch)


def maintain_daily_reports(
    signals: DataFrame,
    daily_reports: KeyedTable,
    runner: StreamRunner,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain the daily reports. A late signal updates its event date's row, however old."""

    def merge_batch(batch: DataFrame, progress: Progress) -> None:
        merge_into_days(batch, daily_reports, datetime.now(UTC), progress, gap)

    daily_reports.create()
    return runner.for_each_batch(signals, merge_batch)


def maintain_report_metrics(
    daily: DataFrame, metrics: KeyedTable, runner: StreamRunner
) -> StreamingQuery:
    """Maintain each user's report metrics from the latest daily row received so far."""
    return runner.upsert_into(get_latest_metrics(daily), metrics)
