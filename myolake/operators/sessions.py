"""Sessionization of signals and the daily metrics derived from sessions.

A session is a sequence of a user's signals within one UTC day, each at most `gap` after the last.
Signals are pre-aggregated into time slots of length `gap`, which cannot contain a session boundary.
Only these partial sessions are sorted, so with the default gap a window holds at most 48 slots,
regardless of signal volume. Late signals are merged by treating stored sessions as partial ones.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    collect_list,
    count,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from myolake.functions.text import union_of_labels
from myolake.functions.times import floor_time, to_micros, micros_between, utc_date
from myolake.operators.ordering import preceding_rows_window
from myolake.operators.signal_totals import duration_sum
from myolake.schemas import DAILY_REPORT, DOUBLE, LONG, TEXT, TIME, schema

SESSION_GAP = timedelta(minutes=30)
USER_DAY = ("user_id", "report_date")

SESSION = schema(
    session_start=TIME, session_end=TIME, signal_count=LONG, total_duration=LONG
)
SESSION_WITH_MUSCLES = schema(SESSION, muscles=ArrayType(TEXT))

_LOAD_TIMES = schema(first_loaded_at=TIME, last_loaded_at=TIME)
REVISABLE_DAY = schema(
    DAILY_REPORT, _LOAD_TIMES, sessions=ArrayType(SESSION_WITH_MUSCLES)
)

# Aggregate function applied to each column when merging partial sessions.
_MERGE_AGGREGATES = {
    "session_start": F.min,
    "session_end": F.max,
    "signal_count": F.sum,
    "total_duration": F.sum,
    "muscles": union_of_labels,
    "first_loaded_at": F.min,
    "last_loaded_at": F.max,
}


def build_partial_sessions(
    signals: DataFrame,
    gap: timedelta = SESSION_GAP,
    with_muscles: bool = False,
    **extra_aggs: Column
) -> DataFrame:
    """Aggregate signals into partial sessions, including the named aggregates in `extra_aggs`.

    Signals with a null user or timestamp are dropped.
    """
    keys = [
        "user_id",
        utc_date("signal_time").alias("report_date"),
        floor_time("signal_time", gap),
    ]
    columns = [*USER_DAY, *SESSION.names, *extra_aggs]
    if with_muscles:
        # Grouping by muscle keeps this a hash aggregation; collecting a set would sort the signals.
        keys.append("muscle_group")
        columns.append(
            expr("nvl2(muscle_group, array(muscle_group), array()) AS muscles")
        )
    return (
        signals.dropna(subset=["user_id", "signal_time"])
        .groupBy(*keys)
        .agg(
            F.min("signal_time").alias("session_start"),
            F.max("signal_time").alias("session_end"),
            count("*").alias("signal_count"),
            duration_sum("total_duration"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
        .select(*columns)
    )


def merge_partial_sessions(
    partials: DataFrame, gap: timedelta = SESSION_GAP, keys: Sequence[str] = USER_DAY
) -> DataFrame:
    """Merge each key's partial sessions that overlap or are at most `gap` apart, then number them."""
    agg_exprs = [
        _MERGE_AGGREGATES[name](name).alias(name)
        for name in partials.columns
        if name in _MERGE_AGGREGATES
    ]
    session_no = F.sum("opens").over(Window.partitionBy(*keys).orderBy("session_start"))
    numbered = _with_session_start_flag(partials, gap, keys).withColumn(
        "session_no", session_no.cast("int")
    )
    return numbered.groupBy(*keys, "session_no").agg(*agg_exprs)


def sessionize(
    signals: DataFrame, gap: timedelta = SESSION_GAP, with_muscles: bool = False
) -> DataFrame:
    """Return one row per session: user, date, number, time range, totals and optional `muscles`."""
    return merge_partial_sessions(
        build_partial_sessions(signals, gap, with_muscles), gap
    )


def build_daily_rows(
    signals: DataFrame,
    as_of: datetime,
    gap: timedelta = SESSION_GAP,
    accuracy: str | None = None,
) -> DataFrame:
    """Build one daily report row per user and day. `avg_duration` is the mean time per session.

    Signals usually have no accuracy, so `avg_accuracy` is null unless `accuracy` names a column.
    """
    partials = build_partial_sessions(signals, gap, with_muscles=True)
    daily = _roll_up(
        _with_session_start_flag(partials, gap, USER_DAY), F.sum("opens"), as_of
    )
    if accuracy is None:
        return daily
    by_day = signals.groupBy("user_id", utc_date("signal_time").alias("report_date"))
    daily_accuracy = by_day.agg(avg(accuracy).cast(DOUBLE).alias("avg_accuracy"))
    return (
        daily.drop("avg_accuracy")
        .join(daily_accuracy, list(USER_DAY))
        .select(*daily.columns)
    )


def update_daily_rows(
    stored: DataFrame,
    partials: DataFrame,
    as_of: datetime,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Merge new partial sessions into the `stored` daily rows for the same days.

    Each row includes its `sessions`, so the next update does not need to reread earlier signals.
    It also records the earliest and latest load times of its signals.
    """
    stored_sessions = stored.select(*USER_DAY, inline("sessions"), *_LOAD_TIMES.names)
    daily = _roll_up(
        merge_partial_sessions(stored_sessions.unionByName(partials), gap),
        count("*"),
        as_of,
        sort_array(collect_list(struct(*SESSION_WITH_MUSCLES.names))).alias("sessions"),
        *(_MERGE_AGGREGATES[name](name).alias(name) for name in _LOAD_TIMES.names),
    )
    return daily.select(REVISABLE_DAY.names)


def _with_session_start_flag(
    partials: DataFrame, gap: timedelta, keys: Sequence[str]
) -> DataFrame:
    """Add `opens`: 1 if the partial session starts a new session, otherwise 0."""
    preceding_end = F.max("session_end").over(
        preceding_rows_window(keys, "session_start")
    )
    continues_session = micros_between(preceding_end, "session_start") <= to_micros(gap)
    return partials.withColumn("opens", when(continues_session, 0).otherwise(1))


def _roll_up(
    df: DataFrame, session_count: Column, as_of: datetime, *extra_aggs: Column
) -> DataFrame:
    return df.groupBy(*USER_DAY).agg(
        F.sum("signal_count").alias("total_signals"),
        (F.sum("total_duration") / session_count).alias("avg_duration"),
        array_join(union_of_labels("muscles"), ",").alias("muscle_groups"),
        session_count.alias("session_count"),
        lit(None).cast(DOUBLE).alias("avg_accuracy"),
        lit(as_of).alias("created_at"),
        *extra_aggs,
    )
