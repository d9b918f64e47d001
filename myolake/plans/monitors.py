"""Streaming jobs that monitor the device fleet."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from myolake import tables
from myolake.operators.dimension import VERSION_ORDER_COLUMNS
from myolake.operators.signal_totals import MEASUREMENTS
from myolake.plans import DEFAULT_AS_OF
from myolake.sources.inbox import poll_inboxes
from myolake.sources.warehouse import Warehouse
from myolake.streaming.monitors import (
    compute_hourly_activity,
    maintain_country_usage,
    maintain_hourly_totals,
    maintain_inactivity_periods,
    get_inactivity_alerts,
)
from myolake.streaming.runner import StreamRunner, await_completion


def hourly_activity_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain hourly user counts and signal statistics per prosthesis type as signals arrive."""
    warehouse = Warehouse(spark, output_dir)
    totals = warehouse.table(tables.HOURLY_TOTALS)
    users = warehouse.table(tables.HOURLY_USERS)
    columns = ("user_id", "prosthesis_type", *MEASUREMENTS)
    runner = StreamRunner(warehouse.checkpoint("hourly"))
    for delivery in warehouse.inbox(
        "hourly", data_dir, "emg_signals", columns
    ).deliveries(every):
        await_completion(
            maintain_hourly_totals(delivery.stream(), totals, users, runner)
        )
    return compute_hourly_activity(totals.read())


def country_usage_two_streams(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain usage totals per country from the signal and customer change streams."""
    warehouse = Warehouse(spark, output_dir)
    customer_usage = warehouse.table(tables.CUSTOMER_USAGE)
    country_usage = warehouse.table(tables.COUNTRY_USAGE)
    signal_columns = ("user_id", "signal_duration")
    version_columns = ("id", *VERSION_ORDER_COLUMNS, "is_deleted", "country")
    signal_inbox = warehouse.inbox(
        "country_signals", data_dir, "emg_signals", signal_columns
    )
    version_inbox = warehouse.inbox(
        "country_moves", data_dir, "customer_versions", version_columns
    )
    runner = StreamRunner(warehouse.checkpoint("countries"))
    for deliveries in poll_inboxes(signal_inbox, version_inbox, every=every):
        streams = (delivery.stream() for delivery in deliveries)
        await_completion(
            maintain_country_usage(*streams, customer_usage, country_usage, runner)
        )
    return country_usage.read()


def device_silence_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    every: timedelta | None = None,
) -> DataFrame:
    """Emit an alert for each period of more than three days in which a user sent no signals."""
    warehouse = Warehouse(spark, output_dir)
    inactivity_periods = warehouse.table(tables.INACTIVITY_PERIODS)
    inbox = warehouse.inbox(
        "silences", data_dir, "emg_signals", ("user_id", "signal_time")
    )
    runner = StreamRunner(warehouse.checkpoint("silences"))
    for delivery in inbox.deliveries(every):
        await_completion(
            maintain_inactivity_periods(delivery.stream(), inactivity_periods, runner)
        )
    return get_inactivity_alerts(inactivity_periods.read(), as_of)
