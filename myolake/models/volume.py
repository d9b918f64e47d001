"""Forecasts of daily signal ingestion volume per prosthesis type."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    lit,
    median,
    pmod,
    sequence,
    try_divide,
    when,
)

from myolake.functions.times import utc_date

HISTORY = timedelta(weeks=4)


def daily_volumes(signals: DataFrame) -> DataFrame:
    """Count `signals` by prosthesis type and UTC load date."""
    with_type = signals.filter(col("prosthesis_type").isNotNull())
    grouped = with_type.groupBy(
        "prosthesis_type", utc_date("loaded_at").alias("load_date")
    )
    return grouped.agg(count("*").alias("signals"))


def forecast_week(volumes: DataFrame, start_date: date) -> DataFrame:
    """Return `forecast_signals` for seven days from `start_date`, using only earlier volumes.

    Usage has weekly seasonality, so the forecast is the fleet-wide volume for that weekday times
    the type's share of the volume. Both are medians over recent weeks, so they are robust to a
    one-day spike. A weekday with no history yet falls back to the median across all days.
    """
    join_keys = ["prosthesis_type", "load_date"]
    history = volumes.filter(col("load_date") < start_date)
    types = history.select("prosthesis_type").distinct()
    date_spine = types.withColumn(
        "load_date", _explode_date_range(start_date - HISTORY, HISTORY.days)
    )

    type_window = Window.partitionBy("prosthesis_type")
    fleet_volume = col("fleet")
    first_load_date = F.min(when(fleet_volume > 0, col("load_date"))).over(type_window)
    day_offset = pmod(datediff("load_date", lit(start_date)), lit(7))
    median_volume = coalesce(median(fleet_volume), F.max("ordinary_day"))
    return (
        date_spine.join(history, join_keys, "left")
        .fillna({"signals": 0})
        .withColumn("fleet", F.sum("signals").over(Window.partitionBy("load_date")))
        .withColumn("fleet", when(col("load_date") >= first_load_date, fleet_volume))
        .withColumn("ordinary_day", median(fleet_volume).over(type_window))
        .withColumn(
            "share", median(try_divide("signals", fleet_volume)).over(type_window)
        )
        .groupBy(
            "prosthesis_type", date_add(lit(start_date), day_offset).alias("load_date")
        )
        .agg(
            coalesce(median_volume * F.max("share"), lit(0.0)).alias("forecast_signals")
        )
    )


def _explode_date_range(start: date, days: int) -> Column:
    return explode(sequence(lit(start), lit(start + timedelta(days=days - 1))))
