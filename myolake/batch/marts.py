"""Full rebuilds and incremental refreshes of the mart and the daily table."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from myolake.operators.mart import activity_mart, user_totals
from myolake.operators.sessions import (
    SESSION_GAP,
    update_daily_rows,
    build_partial_sessions,
)
from myolake.operators.signal_totals import merge_totals_exprs
from myolake.sources.table import KeyedTable, Progress, Table


def rebuild_mart(customers: DataFrame, signals: DataFrame, mart: Table) -> None:
    """Replace the mart atomically. On failure, readers still see the previous version.

    An empty `customers` input indicates a failed extract, so it raises an error.
    """
    if customers.isEmpty():
        raise ValueError("There are no customers; the mart was not replaced.")
    mart.replace(activity_mart(customers, signals))


def merge_into_totals(
    signals: DataFrame, totals: KeyedTable, progress: Progress
) -> None:
    """Merge `signals` into the stored per-user totals. Idempotent for a given `progress`."""

    def merge_totals(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return (
            existing.unionByName(updates).groupBy("user_id").agg(*merge_totals_exprs())
        )

    totals.merge(user_totals(signals), merge_totals, progress)


def merge_into_days(
    signals: DataFrame,
    daily: KeyedTable,
    as_of: datetime,
    progress: Progress,
    gap: timedelta = SESSION_GAP,
) -> None:
    """Merge `signals` into the daily table, reading only the affected days.

    Idempotent for a given `progress`. Without a `loaded_at` column, the load time is `as_of`.
    """
    loaded_at = col("loaded_at") if "loaded_at" in signals.columns else lit(as_of)
    load_time_aggs = {
        "first_loaded_at": F.min(loaded_at),
        "last_loaded_at": F.max(loaded_at),
    }
    daily.merge(
        build_partial_sessions(signals, gap, with_muscles=True, **load_time_aggs),
        lambda existing, updates: update_daily_rows(existing, updates, as_of, gap),
        progress,
    )
