"""Prosthesis usage metrics: volume, engagement and customer segments.

Every operator first aggregates signals to one row per user and day, week or prosthesis type.
Window sizes are therefore bounded by the date range rather than by a user's signal volume.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    floor,
    grouping,
    lit,
    min_by,
    sequence,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    unix_date,
    weekday,
    when,
)

from myolake.functions.times import UNSET_TIMESTAMP, datetime_to_utc_date, utc_date
from myolake.operators.mart import as_users
from myolake.operators.signal_totals import (
    merge_totals_exprs,
    duration_sum,
    mean_amplitude,
    total_signals,
)
from myolake.operators.skew import null_safe_join
from myolake.schemas import INT
from myolake.session import materialize

# Sketches with 2^14 entries are exact up to that many users, with about 0.8% error above that.
_SKETCH_BITS = 14


def get_dated_signals(signals: DataFrame) -> DataFrame:
    """Drop signals with a null user or a null or unset timestamp, and add the UTC `signal_date`."""
    valid_signals = signals.filter(
        col("user_id").isNotNull() & (col("signal_time") != UNSET_TIMESTAMP)
    )
    return valid_signals.withColumn("signal_date", utc_date("signal_time"))


def find_inactive_customers(
    customers: DataFrame,
    signals: DataFrame,
    as_of: datetime,
    inactivity_threshold: timedelta,
) -> DataFrame:
    """Find customers with no signals (`never`) or none within `inactivity_threshold` (`lapsed`)."""
    activity = (
        get_dated_signals(signals)
        .filter((col("signal_time") > UNSET_TIMESTAMP) & (col("signal_time") < as_of))
        .groupBy("user_id")
        .agg(
            F.max("signal_time").alias("last_signal_time"),
            count_distinct("signal_date").alias("active_days"),
        )
    )
    last_signal_time = col("last_signal_time")
    return (
        as_users(customers)
        .join(activity, "user_id", "left")
        .filter(
            last_signal_time.isNull()
            | (last_signal_time < as_of - inactivity_threshold)
        )
        .select(
            "user_id",
            "name",
            "email",
            "phone",
            when(last_signal_time.isNull(), "never")
            .otherwise("lapsed")
            .alias("status"),
            last_signal_time,
            datediff(
                lit(datetime_to_utc_date(as_of)), utc_date(last_signal_time)
            ).alias("days_silent"),
            coalesce("active_days", lit(0)).cast(INT).alias("active_days"),
        )
    )


def compute_segment_totals(customers: DataFrame, signals: DataFrame) -> DataFrame:
    """Aggregate usage by country, ten-year age band and prosthesis type, with all subtotals.

    `rolled_up` is a bitmask of the rolled-up dimensions: 4, 2 and 1 respectively. Each user has
    one country and one age, so after rolling up the type per user, the row count equals the
    distinct user count.
    """
    totals_by_type = total_signals(signals, ["user_id", "prosthesis_type"])
    totals_by_user = totals_by_type.groupingSets(
        [["user_id", "prosthesis_type"], ["user_id"]], "user_id", "prosthesis_type"
    ).agg(grouping("prosthesis_type").alias("all_types"), *merge_totals_exprs())
    age_band = (floor(col("age") / 10) * 10).cast(INT).alias("age_band")
    customer_totals = totals_by_user.join(
        as_users(customers).select("user_id", "country", age_band), "user_id"
    )

    type_columns = ["prosthesis_type", "all_types"]
    grouping_sets = [["country", "age_band"], ["country"], ["age_band"], []]
    grouping_mask = 4 * grouping("country") + 2 * grouping("age_band")
    segments = customer_totals.groupingSets(
        [s + type_columns for s in grouping_sets], *grouping_sets[0], *type_columns
    ).agg(
        grouping_mask.alias("left_out"),
        count("*").alias("user_count"),
        *merge_totals_exprs(),
    )
    return segments.select(
        (col("left_out") + col("all_types")).alias("rolled_up"),
        "country",
        "age_band",
        "prosthesis_type",
        "user_count",
        "signal_count",
        col("duration_sum").alias("total_duration"),
        mean_amplitude().alias("avg_signal_amplitude"),
    )


def compute_rolling_weeks(signals: DataFrame) -> DataFrame:
    """Compare trailing seven-day usage with the previous seven days, per user and active day."""
    daily_usage = (
        signals.dropna(subset=["user_id", "signal_time"])
        .groupBy("user_id", utc_date("signal_time").alias("signal_date"))
        .agg(duration_sum("day_duration"))
        .withColumn("day", unix_date("signal_date"))
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    current_week = user_window.rangeBetween(-6, 0)
    previous_week = user_window.rangeBetween(-13, -7)
    previous_duration = coalesce(F.sum("day_duration").over(previous_week), lit(0))
    return daily_usage.select(
        "user_id",
        "signal_date",
        "day_duration",
        F.sum("day_duration").over(current_week).alias("week_duration"),
        count("*").over(current_week).cast(INT).alias("week_active_days"),
        previous_duration.alias("previous_week_duration"),
    ).withColumn("week_ratio", try_divide("week_duration", "previous_week_duration"))


def compute_streaks(signals: DataFrame, as_of: datetime) -> DataFrame:
    """Summarize each user's streaks of consecutive active days.

    A streak is current if it includes the day before `as_of`.
    """
    active_days = get_dated_signals(signals).select("user_id", "signal_date").distinct()
    # Gaps and islands: date minus row number is constant within a streak, so it is the group key.
    row_number = F.row_number().over(
        Window.partitionBy("user_id").orderBy("signal_date")
    )
    yesterday = datetime_to_utc_date(as_of) - timedelta(days=1)
    streaks = (
        active_days.withColumn("run", unix_date("signal_date") - row_number)
        .groupBy("user_id", "run")
        .agg(
            F.min("signal_date").alias("start"),
            count("*").cast(INT).alias("days"),
            bool_or(col("signal_date") == yesterday).alias("is_current"),
        )
    )
    return streaks.groupBy("user_id").agg(
        F.sum("days").cast(INT).alias("active_days"),
        count("*").cast(INT).alias("streak_count"),
        F.max("days").alias("longest_streak"),
        min_by("start", struct(-col("days"), "start")).alias("longest_streak_start"),
        F.max(when(col("is_current"), col("days")).otherwise(0)).alias(
            "current_streak"
        ),
    )


def compute_weekly_retention(signals: DataFrame) -> DataFrame:
    """Compute the weekly retention rate of each cohort. Weeks start on Monday."""
    week_start = date_sub("signal_date", weekday("signal_date"))
    user_weeks = (
        get_dated_signals(signals)
        .select("user_id", week_start.alias("week"))
        .distinct()
    )
    week_offset = (datediff("week", "cohort_week") / 7).cast(INT)
    active_counts = (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(count("*").alias("active_users"))
    )
    # Every user is active in their cohort's first week, so the maximum is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    cohorts = active_counts.select(
        "cohort_week", "week_offset", cohort_size.alias("cohort_size"), "active_users"
    )
    return cohorts.withColumn("retention", col("active_users") / col("cohort_size"))


def get_top_users(customers: DataFrame, signals: DataFrame, top_n: int) -> DataFrame:
    """Return each country's `top_n` customers by usage time, with their share of its total."""
    usage = signals.groupBy("user_id").agg(
        count("*").alias("signal_count"), duration_sum("total_duration")
    )
    user_countries = as_users(customers).select("user_id", "country")
    customer_usage = materialize(user_countries.join(usage, "user_id"))
    # Spark applies the rank limit within each task before the shuffle, so even a large country
    # shuffles only `top_n` rows per task.
    rank_window = Window.partitionBy("country").orderBy(
        desc("total_duration"), "user_id"
    )
    ranked = customer_usage.withColumn("usage_rank", F.row_number().over(rank_window))
    top_users = ranked.filter(col("usage_rank") <= top_n)
    country_totals = customer_usage.groupBy("country").agg(
        F.sum("total_duration").alias("all_duration")
    )
    return null_safe_join(top_users, country_totals, ["country"], "inner").select(
        "user_id",
        "country",
        "usage_rank",
        "signal_count",
        "total_duration",
        try_divide("total_duration", "all_duration").alias("country_share"),
    )


def approx_count_active_users(
    signals: DataFrame, window_sizes: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct users over trailing windows of `window_sizes` days, per date with signals.

    Only one sketch per date is shuffled. Theta sketches retain the smallest hashes, so estimates
    are unaffected by duplicates or row order.
    """
    daily_sketches = (
        get_dated_signals(signals)
        .groupBy("signal_date")
        .agg(
            count("*").alias("signals"),
            theta_sketch_agg("user_id", _SKETCH_BITS).alias("users"),
        )
    )
    lag = col("lag")

    def estimate_users(window_size: int):
        merged_sketch = theta_union_agg(
            when(lag < window_size, col("users")), _SKETCH_BITS
        )
        return theta_sketch_estimate(merged_sketch).alias(f"users_{window_size}d")

    return (
        daily_sketches.withColumn(
            "lag", explode(sequence(lit(0), lit(max(window_sizes) - 1)))
        )
        .groupBy(date_add("signal_date", lag).alias("signal_date"))
        .agg(
            F.sum(when(lag == 0, col("signals"))).alias("signal_count"),
            *map(estimate_users, window_sizes),
        )
        .dropna(subset=["signal_count"])
    )
