"""Percentiles, baselines, trends and outliers of signal amplitude.

Amplitude is a DECIMAL(5,2), so it has at most 199,999 distinct values. Counting signals per value
reduces a group of any size to a bounded histogram, on which order statistics are exact and cheap.
"""

import math
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regr_slope, unix_micros, when

from myolake.functions.times import SECONDS_PER_DAY
from myolake.operators.signal_totals import amplitude_sum, mean_amplitude
from myolake.operators.skew import lookup_join
from myolake.operators.usage import get_dated_signals
from myolake.schemas import DECIMAL, DOUBLE, LONG, TEXT, schema

_CHANNEL_COLUMNS = ("prosthesis_type", "muscle_group")
_PERCENTILES = {"p05": 5, "p50": 50, "p95": 95, "p99": 99}
_BASELINE_SCHEMA = schema(
    prosthesis_type=TEXT,
    muscle_group=TEXT,
    value_count=LONG,
    kept_count=LONG,
    mean_amplitude=DOUBLE,
    stddev_amplitude=DOUBLE,
    min_kept=DECIMAL,
    max_kept=DECIMAL,
)


def amplitude_trends(signals: DataFrame, min_signals: int = 20) -> DataFrame:
    """Return the least-squares slope of amplitude per day for each user and muscle.

    Only groups with at least `min_signals` signals across two or more dates are included.
    """
    amplitude = col("signal_amplitude")
    epoch_seconds = unix_micros("signal_time") / 1e6
    fitted = (
        get_dated_signals(signals)
        .dropna(subset=["muscle_group", "signal_amplitude"])
        .groupBy("user_id", "muscle_group")
        .agg(
            F.count("*").alias("amplitude_count"),
            amplitude_sum(),
            regr_slope(amplitude.cast(DOUBLE), epoch_seconds).alias("slope"),
            (F.min(amplitude) < F.max(amplitude)).alias("varies"),
            (F.min("signal_date") < F.max("signal_date")).alias("spans_days"),
        )
    )
    slope = when(col("varies"), col("slope") * SECONDS_PER_DAY).otherwise(0.0)
    return fitted.where(
        col("spans_days") & (col("amplitude_count") >= min_signals)
    ).select(
        "user_id",
        "muscle_group",
        col("amplitude_count").alias("signal_count"),
        mean_amplitude().alias("mean_amplitude"),
        slope.alias("slope_per_day"),
    )


def amplitude_percentiles(
    signals: DataFrame, percentiles: Mapping[str, int] = _PERCENTILES
) -> DataFrame:
    """Compute exact amplitude percentiles for each prosthesis type and muscle."""
    histogram = _histogram(signals, _CHANNEL_COLUMNS)
    candidates = {
        name: _value_at_or_above_percentile(
            "signal_amplitude", percentile, _CHANNEL_COLUMNS
        )
        for name, percentile in percentiles.items()
    }
    return (
        histogram.withColumns(candidates)
        .groupBy(*_CHANNEL_COLUMNS)
        .agg(
            F.sum("copies").alias("value_count"),
            *(F.min(name).alias(name) for name in candidates)
        )
    )


def find_outlier_signals(
    signals: DataFrame, mad_threshold: int = 6, min_signals: int = 20
) -> DataFrame:
    """Return the signals whose amplitude is an outlier for their user and muscle.

    An outlier is more than `mad_threshold` median absolute deviations (MAD) from the median.
    """
    keys = ["user_id", "muscle_group"]
    readings = signals.select(*keys, "signal_time", "signal_amplitude").dropna(
        subset=keys
    )
    window = Window.partitionBy(*keys)
    group_size = F.sum("copies").over(window)
    abs_deviation = F.abs(col("signal_amplitude") - col("median_amplitude"))
    mad = col("median_deviation")
    outlier_values = (
        _histogram(readings, keys)
        .withColumn(
            "upper_half", _value_at_or_above_percentile("signal_amplitude", 50, keys)
        )
        .withColumns(
            {
                "median_amplitude": F.min("upper_half").over(window),
                "group_size": group_size,
            }
        )
        .where(col("group_size") >= min_signals)
        .withColumn("distance", abs_deviation)
        .withColumn("far_half", _value_at_or_above_percentile("distance", 50, keys))
        .withColumn("median_deviation", F.min("far_half").over(window))
        .where((mad > 0) & (col("distance") > mad_threshold * mad))
        .select(*keys, "signal_amplitude", "median_amplitude", mad)
    )
    outliers = lookup_join(
        readings, outlier_values, [*keys, "signal_amplitude"], "inner"
    )
    return outliers.select(*readings.columns, "median_amplitude", mad)


def sigma_clipped_baselines(signals: DataFrame, num_sigmas: int = 3) -> DataFrame:
    """Compute sigma-clipped amplitude statistics for each prosthesis type and muscle.

    Values more than `num_sigmas` standard deviations from the mean are removed iteratively until
    convergence. The loop runs on the group's histogram, so signals are scanned only once, and it
    compares integer hundredths, so rounding errors never affect which values are clipped.
    """

    def sigma_clip(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        # Object columns hold Python integers, which cannot overflow.
        weights = pdf["copies"].astype(object)
        values = (
            pdf["signal_amplitude"]
            .map(lambda amplitude: int(amplitude * 100))
            .astype(object)
        )
        while True:
            count = weights.sum()
            total = (weights * values).sum()
            scaled_variance = count * (weights * values * values).sum() - total * total
            is_inlier = (values * count - total) ** 2 <= num_sigmas**2 * scaled_variance
            if is_inlier.all():
                break
            weights = weights[is_inlier]
            values = values[is_inlier]
        inliers = pdf["signal_amplitude"][values.index]
        mean = total / (100 * count)
        stddev = math.sqrt(scaled_variance) / (100 * count)
        row = (
            *key,
            pdf["copies"].sum(),
            count,
            mean,
            stddev,
            inliers.min(),
            inliers.max(),
        )
        return pd.DataFrame([row])

    histogram = _histogram(
        signals.dropna(subset=list(_CHANNEL_COLUMNS)), _CHANNEL_COLUMNS
    )
    return histogram.groupBy(*_CHANNEL_COLUMNS).applyInPandas(
        sigma_clip, _BASELINE_SCHEMA
    )


def _histogram(signals: DataFrame, keys: Sequence[str]) -> DataFrame:
    with_amplitude = signals.where(col("signal_amplitude").isNotNull())
    return with_amplitude.groupBy(*keys, "signal_amplitude").agg(
        F.count("*").alias("copies")
    )


def _value_at_or_above_percentile(
    value_col: str, percentile: int, keys: Sequence[str]
) -> Column:
    """Return `value_col` for histogram rows at or above the percentile, and null otherwise.

    The minimum of the result within a group is that group's percentile.
    """
    cumulative = Window.partitionBy(*keys).orderBy(value_col)
    unbounded = cumulative.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_at_or_above = 100 * F.sum("copies").over(cumulative) >= percentile * F.sum(
        "copies"
    ).over(unbounded)
    return when(is_at_or_above, col(value_col))
