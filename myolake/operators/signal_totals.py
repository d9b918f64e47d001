"""Signal statistics stored as sums, counts and maxima so that partial aggregates can be merged."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DecimalType

from myolake.schemas import LONG, TIME, schema

_SUMS = schema(
    signal_count=LONG,
    timed_count=LONG,
    duration_sum=LONG,
    duration_count=LONG,
    amplitude_sum=DecimalType(18, 2),
    amplitude_count=LONG,
)
_MAXIMA = schema(max_frequency=LONG, last_signal_time=TIME)
TOTALS = schema(_SUMS, _MAXIMA)

# Signal columns used to compute the totals.
MEASUREMENTS = (
    "signal_frequency",
    "signal_duration",
    "signal_amplitude",
    "signal_time",
)


def duration_sum(alias: str) -> Column:
    """Return the sum of signal durations in seconds, treating nulls as 0."""
    return expr(f"coalesce(sum(signal_duration), 0) AS {alias}")


def amplitude_sum() -> Column:
    """Return the exact decimal sum of signal amplitudes."""
    # The cast gives the sum precision 18: enough for trillions of signals, still backed by a long.
    return expr("sum(CAST(signal_amplitude AS DECIMAL(8,2))) AS amplitude_sum")


def total_signals(signals: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Aggregate `signals` into `TOTALS`, grouped by `keys`."""
    return signals.groupBy(*keys).agg(
        expr("count(*) AS signal_count"),
        expr("count(signal_time) AS timed_count"),
        duration_sum("duration_sum"),
        expr("count(signal_duration) AS duration_count"),
        amplitude_sum(),
        expr("count(signal_amplitude) AS amplitude_count"),
        expr("max(signal_frequency) AS max_frequency"),
        expr("max(signal_time) AS last_signal_time"),
    )


def merge_totals_exprs() -> list[Column]:
    """Return the aggregate expressions that merge `TOTALS` rows."""
    sums = [
        f"CAST(sum({c.name}) AS {c.dataType.simpleString()}) AS {c.name}" for c in _SUMS
    ]
    maxima = [f"max({name}) AS {name}" for name in _MAXIMA.names]
    return [expr(aggregate) for aggregate in sums + maxima]


def mean_duration() -> Column:
    """Return the mean duration for a `TOTALS` row, or null if it has no durations."""
    return expr("try_divide(duration_sum, duration_count)")


def mean_amplitude() -> Column:
    """Return the mean amplitude for a `TOTALS` row, or null if it has no amplitudes."""
    return expr("try_divide(double(amplitude_sum * 100), amplitude_count * 100)")
