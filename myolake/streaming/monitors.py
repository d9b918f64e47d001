"""Streaming fleet monitors: hourly activity, usage by country and inactive devices."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lead, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from myolake.functions.times import (
    UNSET_TIMESTAMP,
    floor_time,
    to_micros,
    micros_between,
    utc_date,
)
from myolake.operators.dimension import VERSION_ORDER_COLUMNS
from myolake.operators.sessions import merge_partial_sessions
from myolake.operators.signal_totals import (
    merge_totals_exprs,
    mean_amplitude,
    total_signals,
)
from myolake.session import materialize
from myolake.sources.table import KeyedTable, Progress, Table
from myolake.streaming.runner import StreamRunner
from myolake.streaming.signals import get_new_rows

INACTIVITY_THRESHOLD = timedelta(hours=72)

_HOURLY_KEY = ("hour_start", "prosthesis_type")


def maintain_hourly_totals(
    signals: DataFrame, hourly: KeyedTable, seen_users: Table, runner: StreamRunner
) -> StreamingQuery:
    """Maintain signal totals and distinct user counts per hour and prosthesis type.

    `seen_users` tracks the users already counted in each hour, so a batch adds only new ones.
    """

    def merge_totals(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return _aggregate_by_hour(existing.unionByName(updates))

    def merge_batch(batch: DataFrame, progress: Progress) -> None:
        by_user = materialize(total_signals(batch, [*_HOURLY_KEY, "user_id"]))
        user_hours = by_user.select(
            *_HOURLY_KEY, "user_id", utc_date("hour_start").alias("signal_date")
        )
        new_users = materialize(
            get_new_rows(user_hours.filter("user_id IS NOT NULL"), seen_users)
        )
        user_counts = new_users.select(*_HOURLY_KEY, lit(1).alias("user_count"))
        batch_totals = _aggregate_by_hour(
            by_user.unionByName(user_counts, allowMissingColumns=True)
        )
        # Commit the totals first, so a retry between the two writes finds the same new users.
        hourly.merge(batch_totals, merge_totals, progress)
        seen_users.append(new_users, progress)

    hourly.create()
    seen_users.create()
    hour = floor_time("signal_time", timedelta(hours=1))
    with_hour = signals.filter("signal_time IS NOT NULL").withColumn("hour_start", hour)
    return runner.for_each_batch(with_hour, merge_batch)


def compute_hourly_activity(totals: DataFrame) -> DataFrame:
    """Compute the fleet monitor's metrics from the output of `maintain_hourly_totals`."""
    avg_amplitude = mean_amplitude().alias("avg_signal_amplitude")
    return totals.select(
        *_HOURLY_KEY, "signal_count", "user_count", avg_amplitude, "max_frequency"
    )


def maintain_country_usage(
    signals: DataFrame,
    versions: DataFrame,
    customers: KeyedTable,
    countries: Table,
    runner: StreamRunner,
) -> StreamingQuery:
    """Maintain usage per country from the signal and customer version streams.

    `customers` holds each user's totals and latest version. Each batch retracts its users' previous
    contributions and adds their current ones, which handles country changes, deletes and restores.
    """
    usage = signals.select(
        "user_id",
        lit(1).alias("signal_count"),
        col("signal_duration").alias("total_duration"),
    )
    version = struct(*VERSION_ORDER_COLUMNS, "is_deleted", "country").alias("version")
    events = usage.unionByName(
        versions.select(col("id").alias("user_id"), version), allowMissingColumns=True
    )

    def merge_batch(batch: DataFrame, progress: Progress) -> None:
        updates = materialize(_aggregate_by_customer(batch))
        before = materialize(customers.lookup(updates))
        after = _aggregate_by_customer(before.unionByName(updates))
        combined = (
            countries.read()
            .union(_compute_country_deltas(before, -1))
            .union(_compute_country_deltas(after, 1))
        )
        sums = [F.sum(name).alias(name) for name in combined.columns[1:]]
        totals = combined.groupBy("country").agg(*sums).filter("customer_count > 0")
        # Commit the totals first, so a retry between the two writes reads the same `before`.
        countries.replace(totals, progress)
        customers.upsert(after, progress)

    countries.create()
    customers.create()
    return runner.for_each_batch(events, merge_batch)


def maintain_inactivity_periods(
    signals: DataFrame,
    periods: KeyedTable,
    runner: StreamRunner,
    threshold: timedelta = INACTIVITY_THRESHOLD,
) -> StreamingQuery:
    """Maintain each user's inactivity periods over `threshold`, and the one since their last signal.

    Each row also stores the start of the preceding active period. Active periods are the only
    state needed for late signals to shorten, split or remove an inactivity period. They are more
    than `threshold` apart, so each user has few of them.
    """
    user_window = Window.partitionBy("user_id").orderBy("session_start")

    def merge_periods(existing: DataFrame, partial_sessions: DataFrame) -> DataFrame:
        active_periods = existing.select("user_id", "active_from", "silent_from").toDF(
            *partial_sessions.columns
        )
        return merge_partial_sessions(
            active_periods.union(partial_sessions), threshold, ["user_id"]
        ).select(
            "user_id",
            col("session_start").alias("active_from"),
            col("session_end").alias("silent_from"),
            lead("session_start").over(user_window).alias("resumed_at"),
        )

    def merge_batch(batch: DataFrame, progress: Progress) -> None:
        partial_sessions = batch.groupBy(
            "user_id", floor_time("signal_time", threshold).alias("slot")
        ).agg(
            F.min("signal_time").alias("session_start"),
            F.max("signal_time").alias("session_end"),
        )
        periods.merge(partial_sessions.drop("slot"), merge_periods, progress)

    periods.create()
    valid_signals = signals.filter(
        col("user_id").isNotNull() & (col("signal_time") > UNSET_TIMESTAMP)
    )
    return runner.for_each_batch(
        valid_signals.select("user_id", "signal_time"), merge_batch
    )


def get_inactivity_alerts(
    periods: DataFrame, as_of: datetime, threshold: timedelta = INACTIVITY_THRESHOLD
) -> DataFrame:
    """Return the inactivity periods that exceed `threshold` at `as_of`, with their duration."""
    resumed_at = when(col("resumed_at") < as_of, col("resumed_at"))
    duration_micros = micros_between("silent_from", coalesce(resumed_at, lit(as_of)))
    return periods.filter(duration_micros > to_micros(threshold)).select(
        "user_id",
        "silent_from",
        resumed_at.alias("resumed_at"),
        floor(duration_micros / 1_000_000).alias("silent_seconds"),
    )


def _aggregate_by_hour(totals: DataFrame) -> DataFrame:
    user_count = coalesce(F.sum("user_count"), lit(0)).alias("user_count")
    return totals.groupBy(*_HOURLY_KEY).agg(*merge_totals_exprs(), user_count)


def _aggregate_by_customer(events: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("signal_count", "total_duration")]
    user_events = events.filter(col("user_id").isNotNull())
    return (
        user_events.groupBy("user_id")
        .agg(F.max("version").alias("version"), *sums)
        .fillna(0)
    )


def _compute_country_deltas(customers: DataFrame, sign: int) -> DataFrame:
    """Return each non-deleted customer's contribution to country totals, negated if `sign` is -1."""
    return customers.filter(col("version.is_deleted") != 1).select(
        "version.country",
        lit(sign).alias("customer_count"),
        when(col("signal_count") > 0, sign).otherwise(0).alias("active_customers"),
        (sign * col("signal_count")).alias("signal_count"),
        (sign * col("total_duration")).alias("total_duration"),
    )
