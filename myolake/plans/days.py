"""Batch, incremental and streaming jobs for usage sessions and daily rollups."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from myolake import tables
from myolake.batch.marts import merge_into_days
from myolake.operators.sessions import SESSION, USER_DAY, build_daily_rows, sessionize
from myolake.plans import DEFAULT_AS_OF
from myolake.session import materialize
from myolake.sources.inputs import read_table
from myolake.sources.warehouse import Warehouse
from myolake.streaming.runner import StreamRunner, await_completion
from myolake.streaming.usage import maintain_daily_reports, maintain_sessions

_SESSION_INPUTS = ("user_id", "signal_time", "signal_duration")
_DAY_INPUTS = (*_SESSION_INPUTS, "muscle_group")
_DAILY_METRIC_COLUMNS = (
    *USER_DAY,
    "total_signals",
    "avg_duration",
    "muscle_groups",
    "session_count",
)


def usage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's signals, splitting at midnight or after 30 minutes of inactivity."""
    sessions = sessionize(read_table(spark, data_dir, "emg_signals"))
    return sessions.select("user_id", *SESSION.names, "session_no")


def daily_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild the per-user daily metrics table from the raw signals."""
    daily_table = Warehouse(spark, output_dir).table(tables.DAILY_ROLLUP)
    # Materialize first: sorting samples the rows, which would otherwise compute sessions twice.
    daily_table.replace(
        materialize(build_daily_rows(read_table(spark, data_dir, "emg_signals"), as_of))
    )
    return daily_table.read()


def merge_late_signals_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Merge the last week's loads into the daily table, recomputing only affected user-days.

    Only unprocessed signals are read, starting with those loaded before that week. `merge_action`
    indicates whether the week's loads `kept`, `inserted` or `updated` a row.
    """
    warehouse = Warehouse(spark, output_dir)
    week_ago = as_of - timedelta(days=7)
    daily_table = warehouse.table(tables.MERGED_DAILY_REPORTS)
    columns = (*_DAY_INPUTS, "loaded_at")
    inbox = warehouse.inbox(
        "late_signals", data_dir, "emg_signals", columns, cut=week_ago
    )
    for batch in inbox.deliveries():
        for signals, progress in batch.around_cut("loaded_at"):
            merge_into_days(signals, daily_table, as_of, progress)
    action = (
        when(col("last_loaded_at") < week_ago, "kept")
        .when(col("first_loaded_at") >= week_ago, "inserted")
        .otherwise("updated")
    )
    return daily_table.read().select(
        *_DAILY_METRIC_COLUMNS, action.alias("merge_action")
    )


def usage_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Update the session table as signals arrive, merging sessions bridged by late signals."""
    warehouse = Warehouse(spark, output_dir)
    sessions = warehouse.table(tables.LIVE_SESSIONS)
    inbox = warehouse.inbox("sessions", data_dir, "emg_signals", _SESSION_INPUTS)
    runner = StreamRunner(warehouse.checkpoint("sessions"))
    for batch in inbox.deliveries(every):
        await_completion(maintain_sessions(batch.stream(), sessions, runner))
    return sessions.read().select("user_id", *SESSION.names)


def daily_rollup_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Update per-user daily metrics as signals arrive, accepting arbitrarily late data."""
    warehouse = Warehouse(spark, output_dir)
    daily_table = warehouse.table(tables.LIVE_DAILY_REPORTS)
    runner = StreamRunner(warehouse.checkpoint("days"))
    for batch in warehouse.inbox(
        "days", data_dir, "emg_signals", _DAY_INPUTS
    ).deliveries(every):
        await_completion(maintain_daily_reports(batch.stream(), daily_table, runner))
    return daily_table.read().select(*_DAILY_METRIC_COLUMNS)
