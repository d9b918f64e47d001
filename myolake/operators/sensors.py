"""Sensor and clock fault detection. A device is identified by its user and prosthesis type."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    exp,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    lit,
    log,
    max_by,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from myolake.functions.times import (
    UNSET_TIMESTAMP,
    floor_time,
    to_micros,
    micros_between,
)
from myolake.operators.skew import repartition_by_size
from myolake.operators.usage import get_dated_signals
from myolake.session import materialize

DEVICE_KEY = ("user_id", "prosthesis_type")

# A sensor is considered stuck after a run of at least this many identical readings. Readings are
# aggregated into time slots, and a slot containing any other value ends the run.
_MIN_FLAT_READINGS = 4
_SLOT_DURATION = timedelta(minutes=30)

# A ceiling candidate must be the maximum amplitude of at least _MIN_CEILING_SLOTS non-flat slots,
# and be reached at least _CEILING_DOMINANCE times as often as spikes exceed it.
_MIN_CEILING_SLOTS = 3
_CEILING_DOMINANCE = 3

# Minimum residual degrees of freedom for a trend (daily levels minus regression parameters).
_SPARE_DAYS = 5

# Scores are lower confidence bounds, this many standard errors below the observed value. Healthy
# devices have no flat or clipped readings but do have some slope by chance, so trends need a
# higher z-score.
_WILSON_Z_SCORE = 2.0
_TREND_Z_SCORE = 3.0

# Scores below this threshold still affect the ranking, but no fault is reported.
_FAULT_SCORE_THRESHOLD = 0.05

# A task holds its rows in several sorts and hash tables at once, so it uses many times more memory
# than the compressed size Spark would use for partition sizing.
_SIGNALS_PER_TASK = 300_000


def rank_devices(signals: DataFrame) -> DataFrame:
    """Score each device from 0 to 1 on three fault types and rank by the highest score.

    - stuck: the fraction of its readings, or of one muscle's, in constant-value runs;
    - saturated: the fraction of readings clipped at the device's own `ceiling`;
    - drifting: the relative change in level due to a steady trend since the first day.

    A device with few readings scores low until there is enough evidence, and re-sent signals add
    none. `drift_per_day` is the slope of log amplitude, so -0.01 is a loss of about 1% per day.
    """
    scores = {
        "stuck": greatest(
            _wilson_lower_bound(col("flat"), col("readings")), "flat_muscle"
        ),
        "saturated": _wilson_lower_bound(col("clipped"), col("readings")),
        "drifting": _drift_lower_bound(),
    }
    top_fault = greatest(
        *(
            struct(col(f"{f}_score").alias("score"), lit(f).alias("fault"))
            for f in scores
        )
    )
    scored = (
        _aggregate_device_stats(
            _with_clipping(_with_flatness(_aggregate_slots(signals)))
        )
        .select(
            *DEVICE_KEY,
            "signal_count",
            "ceiling",
            try_divide("xy", "xx").alias("drift_per_day"),
            *(score.alias(f"{fault}_score") for fault, score in scores.items()),
        )
        .withColumn(
            "suspected_fault",
            when(top_fault["score"] >= _FAULT_SCORE_THRESHOLD, top_fault["fault"]),
        )
        .withColumn("fault_score", F.round(top_fault["score"], 3))
    )
    return _with_rank(materialize(scored))


def detect_clock_faults(signals: DataFrame, tolerance: timedelta) -> DataFrame:
    """Find devices that sent signals with a missing, unset or future timestamp.

    A clock is ahead if a signal's timestamp is more than `tolerance` after its load time. Faulty
    timestamps map to the wrong day or to none; `is_current` flags whether the latest load had any.
    """
    event_time = col("signal_time")
    fault = col("fault")
    micros_ahead = micros_between("loaded_at", event_time)
    fault_type = (
        when(event_time.isNull(), "untimed")
        .when(event_time == UNSET_TIMESTAMP, "unset")
        .when(micros_ahead > to_micros(tolerance), "ahead")
    )
    last_fault_at = F.max(when(fault.isNotNull(), col("loaded_at")))
    return (
        signals.dropna(subset=["user_id"])
        .withColumns({"fault": fault_type, "lead": micros_ahead})
        .groupBy(*DEVICE_KEY)
        .agg(
            count("*").alias("signal_count"),
            *(
                count_if(fault == f).alias(f"{f}_signals")
                for f in ("untimed", "unset", "ahead")
            ),
            expr(
                "max(lead) FILTER (WHERE fault = 'ahead') DIV 1000000 AS max_seconds_ahead"
            ),
            last_fault_at.alias("last_fault_at"),
            (last_fault_at == F.max("loaded_at")).alias("is_current"),
        )
        .dropna(subset=["last_fault_at"])
    )


def _aggregate_slots(signals: DataFrame) -> DataFrame:
    """Aggregate by device, muscle and half hour. `at_highest` counts readings at the maximum."""
    amplitude = col("signal_amplitude")
    keys = [*DEVICE_KEY, "muscle_group", "signal_date", "slot"]
    valid_signals = (
        get_dated_signals(signals)
        .dropna(subset=["prosthesis_type", "signal_amplitude"])
        .withColumn("slot", floor_time("signal_time", _SLOT_DURATION))
        .select(*keys, amplitude, "signal_time")
    )
    repartitioned, num_partitions = repartition_by_size(
        valid_signals, keys, _SIGNALS_PER_TASK
    )
    amplitude_counts = repartitioned.groupBy(*keys, amplitude).agg(
        F.sum("copies").alias("signal_count"),
        count_distinct("signal_time").alias("readings"),
    )
    slots = amplitude_counts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("signal_count", "readings")),
        F.min(amplitude).alias("lowest"),
        F.max(amplitude).alias("highest"),
        max_by("readings", amplitude).alias("at_highest"),
        avg(log(amplitude)).alias("level"),
    )
    # Rows per device are now bounded by the time range, and all later steps reuse this shuffle.
    return slots.repartition(num_partitions, *DEVICE_KEY)


def _with_flatness(slots: DataFrame) -> DataFrame:
    """Add `is_flat`: whether the slot is in a constant-value run for its muscle or device."""
    constant_value = when(col("lowest") == col("highest"), col("highest"))
    slots = slots.withColumns({"steady": constant_value, "is_flat": lit(False)})
    for partition_keys in (DEVICE_KEY, (*DEVICE_KEY, "muscle_group")):
        slot_window = Window.partitionBy(*partition_keys).orderBy(
            "slot", "muscle_group"
        )
        continues_run = (col("steady") == lag("steady").over(slot_window)).eqNullSafe(
            True
        )
        run_length = F.sum("readings").over(
            Window.partitionBy(*partition_keys, "stretch")
        )
        is_flat = col("is_flat") | (
            isnotnull("steady") & (run_length >= _MIN_FLAT_READINGS)
        )
        slots = (
            slots.withColumn("moves", ~continues_run)
            .withColumn("stretch", count_if("moves").over(slot_window))
            .withColumn("is_flat", is_flat)
        )
    return slots


def _with_clipping(slots: DataFrame) -> DataFrame:
    """Add the device's `ceiling`, and count each slot's readings as `clipped`, `flat` or neither.

    `level` is set to null for slots with clipped or flat readings.
    """
    peak_window = Window.partitionBy(*DEVICE_KEY).orderBy(desc("highest"))
    same_peak_window = peak_window.rangeBetween(Window.currentRow, Window.currentRow)
    peak_count = F.sum("at_highest").over(same_peak_window)
    spike_count = F.sum("at_highest").over(peak_window) - peak_count
    slot_count = count_if(~col("is_flat")).over(same_peak_window)
    is_ceiling = (slot_count >= _MIN_CEILING_SLOTS) & (
        peak_count >= _CEILING_DOMINANCE * spike_count
    )
    candidates = slots.withColumn(
        "pile", when(is_ceiling, struct(peak_count, "highest"))
    )
    with_ceiling = candidates.withColumn(
        "pile", F.max("pile").over(Window.partitionBy(*DEVICE_KEY))
    )
    at_ceiling = col("highest").eqNullSafe(col("pile.highest"))
    return with_ceiling.withColumns(
        {
            "ceiling": col("pile.highest"),
            "clipped": when(at_ceiling, col("at_highest")).otherwise(0),
            "flat": when(col("is_flat") & ~at_ceiling, col("readings")).otherwise(0),
            "level": when(~col("is_flat") & ~at_ceiling, col("level")),
        }
    )


def _aggregate_device_stats(slots: DataFrame) -> DataFrame:
    """Compute per-device counts and regression sums for a pooled slope of daily muscle levels.

    Each muscle is centred on its own mean, so a change in muscle mix is not mistaken for drift.
    """
    agg_exprs = [
        F.sum(name).alias(name)
        for name in ("signal_count", "readings", "clipped", "flat")
    ]
    agg_exprs.append(F.max("ceiling").alias("ceiling"))
    day = unix_date("signal_date")
    measured_day = when(col("level").isNotNull(), day)
    return (
        slots.groupBy(*DEVICE_KEY, "muscle_group", "signal_date")
        .agg(*agg_exprs, avg("level").alias("level"))
        .groupBy(*DEVICE_KEY, "muscle_group")
        .agg(
            *agg_exprs,
            greatest(count("level") - 1, lit(0)).alias("spare_days"),
            (F.max(measured_day) - F.min(measured_day)).alias("span"),
            regr_sxx("level", day).alias("xx"),
            regr_sxy("level", day).alias("xy"),
            regr_syy("level", day).alias("yy"),
        )
        .groupBy(*DEVICE_KEY)
        .agg(
            *agg_exprs,
            F.max(_wilson_lower_bound(col("flat"), col("readings"))).alias(
                "flat_muscle"
            ),
            (F.sum("spare_days") - 1).alias("spare_days"),
            F.max("span").alias("span"),
            *(F.sum(name).alias(name) for name in ("xx", "xy", "yy")),
        )
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval for a proportion."""
    margin = _WILSON_Z_SCORE * sqrt(
        successes * (1 - successes / trials) + _WILSON_Z_SCORE**2 / 4
    )
    return (successes + _WILSON_Z_SCORE**2 / 2 - margin) / (trials + _WILSON_Z_SCORE**2)


def _drift_lower_bound() -> Column:
    """Return the relative change in level at the lower confidence bound of the absolute slope."""
    sxx, sxy, syy, dof = map(col, ("xx", "xy", "yy", "spare_days"))
    std_error = sqrt(try_divide(F.abs(sxx * syy - sxy * sxy), dof * sxx * sxx))
    # Approximate the Student's t quantile, as the standard error is itself uncertain with few days.
    t_critical = _TREND_Z_SCORE * (
        1 + try_divide(lit(_TREND_Z_SCORE**2 + 1), 4 * dof - 8)
    )
    slope = greatest(F.abs(try_divide(sxy, sxx)) - t_critical * std_error, lit(0.0))
    return when(dof >= _SPARE_DAYS, 1 - exp(-slope * col("span"))).otherwise(0.0)


def _with_rank(scored: DataFrame) -> DataFrame:
    """Rank by counting devices per score. Three decimals allow at most 1,001 distinct scores."""
    score_counts = scored.groupBy("fault_score").count()
    higher_count = aggregate(
        F.filter("levels", lambda x: x["fault_score"] > col("fault_score")),
        lit(0).cast("long"),
        lambda acc, x: acc + x["count"],
    )
    ranks = (
        score_counts.agg(collect_list(struct("fault_score", "count")).alias("levels"))
        .withColumn("fault_score", explode("levels.fault_score"))
        .select("fault_score", (higher_count + 1).alias("service_rank"))
    )
    return scored.join(broadcast(ranks), "fault_score").select(
        "service_rank", *scored.columns
    )
