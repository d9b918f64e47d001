"""Muscle usage analytics: activation sequences, shares, transitions and frequent itemsets."""

from datetime import timedelta

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    explode,
    expr,
    lag,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    stack,
    try_divide,
    unix_seconds,
    when,
)

from myolake.functions.times import floor_time, to_micros, micros_between, utc_date
from myolake.operators.sessions import SESSION_GAP
from myolake.operators.skew import count_by_key, lookup_join, split_hot_keys
from myolake.session import materialize, get_shuffle_partitions

# Maximum number of duplicate signals that a single row is exploded back into.
_MAX_RUN = 100_000

# Sorts before every real hour, matching the nulls-first ordering of timestamps.
_NULL_HOUR_SENTINEL = -(2**63)


def number_activations(signals: DataFrame, max_run: int = _MAX_RUN) -> DataFrame:
    """Number each user's muscle activations by time, one row each to avoid oversized arrays.

    Each (user, hour) is numbered separately, offset by the row count of the user's earlier hours.
    For hot keys, duplicate signals are counted rather than sorted.
    """
    hour = unix_seconds(floor_time("signal_time", timedelta(hours=1)))
    items = signals.dropna(subset=["user_id", "muscle_group"]).select(
        "user_id",
        "signal_time",
        "muscle_group",
        coalesce(hour, lit(_NULL_HOUR_SENTINEL)).alias("hour"),
    )
    keys = ["user_id", "hour"]
    running_window = Window.partitionBy("user_id").orderBy("hour")
    user_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts = materialize(count_by_key(items, keys))
    offsets = counts.select(
        *keys,
        (F.sum("key_rows").over(running_window) - col("key_rows")).alias("offset"),
        F.sum("key_rows").over(user_window).alias("list_length"),
    )
    hour_window = Window.partitionBy(*keys).orderBy("signal_time", "muscle_group")
    normal_rows, hot_rows = (
        df.join(offsets, keys) for df in split_hot_keys(items, keys, counts)
    )
    numbered = normal_rows.withColumn(
        "item_no", col("offset") + row_number().over(hour_window)
    )

    # Split each run of duplicates into row number ranges so they can be exploded in parallel.
    range_starts = sequence(
        expr("last - copies + 1"), "last", lit(max_run).cast("long")
    )
    exploded = (
        hot_rows.withColumn("last", col("offset") + F.sum("copies").over(hour_window))
        .withColumn("first", explode(range_starts))
        .withColumn("last", least("last", col("first") + (max_run - 1)))
        .repartition(get_shuffle_partitions(signals.sparkSession), "user_id", "first")
        .withColumn("item_no", explode(sequence("first", "last")))
    )
    columns = ["user_id", "item_no", "signal_time", "muscle_group", "list_length"]
    return numbered.select(*columns).union(exploded.select(*columns))


def compute_muscle_shares(signals: DataFrame) -> DataFrame:
    """Compute each muscle's share of a user's signals and of the fleet's, per prosthesis type."""
    keys = ["user_id", "prosthesis_type", "muscle_group"]
    counts = (
        signals.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("signal_count"))
    )
    counts = materialize(counts)
    count = col("signal_count")

    type_window = Window.partitionBy("prosthesis_type")
    fleet_shares = (
        counts.groupBy(*keys[1:])
        .agg(F.sum(count).alias("signal_count"))
        .select(
            *keys[1:], (count / F.sum(count).over(type_window)).alias("fleet_share")
        )
    )
    device_window = Window.partitionBy("user_id", "prosthesis_type")
    rank = row_number().over(device_window.orderBy(count.desc(), "muscle_group"))
    user_shares = counts.withColumns(
        {
            "user_share": count / F.sum(count).over(device_window),
            "is_dominant": rank == 1,
        }
    )
    shares = lookup_join(user_shares, fleet_shares, keys[1:], "inner")
    return shares.select(*keys, count, "user_share", "fleet_share", "is_dominant")


def count_transitions(signals: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Count how often one muscle directly follows another within a session, per prosthesis type.

    Duplicate signals of a hot (device, day) key are pre-aggregated, so its window partition holds
    at most one row per timestamp and muscle, however many signals the user sends.
    """
    keys = ["user_id", "prosthesis_type", "signal_time", "muscle_group"]
    dated = (
        signals.select(*keys)
        .dropna()
        .withColumn("signal_date", utc_date("signal_time"))
    )
    partition_keys = ["user_id", "prosthesis_type", "signal_date"]
    normal_rows, hot_rows = split_hot_keys(dated, partition_keys)
    day_window = Window.partitionBy(*partition_keys).orderBy(
        "signal_time", "muscle_group"
    )
    lagged = normal_rows.unionByName(hot_rows).select(
        "prosthesis_type",
        "copies",
        col("muscle_group").alias("to_muscle"),
        lag("muscle_group").over(day_window).alias("previous"),
        micros_between(lag("signal_time").over(day_window), "signal_time").alias(
            "pause"
        ),
    )
    # A run of duplicates has one transition from the previous run in its session, plus one
    # self-transition for each additional copy.
    incoming_count = when(col("pause") <= to_micros(gap), 1).cast("long")
    incoming = [col("previous"), incoming_count, col("pause") / 1e6]
    self_loops = [col("to_muscle"), col("copies") - 1, lit(0.0)]
    transitions = stack(lit(2), *incoming, *self_loops).alias(
        "from_muscle", "times", "seconds"
    )
    pair_counts = (
        lagged.select("prosthesis_type", "to_muscle", transitions)
        .filter(col("times") > 0)
        .groupBy("prosthesis_type", "from_muscle", "to_muscle")
        .agg(F.sum("times").alias("transitions"), F.sum("seconds").alias("seconds"))
    )
    outgoing_total = F.sum("transitions").over(
        Window.partitionBy("prosthesis_type", "from_muscle")
    )
    return pair_counts.withColumns(
        {
            "probability": col("transitions") / outgoing_total,
            "avg_gap_seconds": col("seconds") / col("transitions"),
        }
    ).drop("seconds")


def find_frequent_itemsets(
    sessions: DataFrame, support_denominator: int = 100
) -> DataFrame:
    """Find every set of muscles that occurs in at least 1 / `support_denominator` of sessions."""
    baskets = materialize(sessions.select("muscles"))
    num_sessions = baskets.count()
    min_count = max(1, -(-num_sessions // support_denominator))
    # Subtract half a session so that floating-point rounding cannot shift the support threshold.
    fp_growth = FPGrowth(
        itemsCol="muscles",
        minSupport=(min_count - 0.5) / max(num_sessions, 1),
        numPartitions=get_shuffle_partitions(sessions.sparkSession),
    )
    return fp_growth.fit(baskets).freqItemsets.select(
        array_join(sort_array("items"), "|").alias("muscles"),
        array_size("items").alias("set_size"),
        col("freq").alias("session_count"),
        try_divide("freq", lit(num_sessions)).alias("support"),
    )
