"""Usage summary: signal statistics and muscle groups for each non-deleted customer with signals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, collect_list, sort_array, when
from pyspark.sql.types import ArrayType

from myolake.functions.text import union_of_labels
from myolake.operators.dimension import PROFILE_COLUMNS
from myolake.operators.signal_totals import (
    MEASUREMENTS,
    TOTALS,
    merge_totals_exprs,
    mean_amplitude,
    mean_duration,
    total_signals,
)
from myolake.schemas import LONG, TEXT, schema

USAGE_INPUTS = ("user_id", "muscle_group", *MEASUREMENTS)
USAGE = schema(
    schema(user_id=LONG), TOTALS, muscles=ArrayType(TEXT), labelled_count=LONG
)


def usage_by_user(signals: DataFrame) -> DataFrame:
    """Aggregate signals to one `USAGE` row per user, including users who are not yet customers."""
    totals_by_muscle = total_signals(
        signals.dropna(subset=["user_id"]), ["user_id", "muscle_group"]
    )
    labelled_count = when(
        col("muscle_group").isNotNull(), col("signal_count")
    ).otherwise(0)
    return totals_by_muscle.groupBy("user_id").agg(
        *merge_totals_exprs(),
        sort_array(collect_list("muscle_group")).alias("muscles"),
        F.sum(labelled_count).alias("labelled_count"),
    )


def add_usage(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Merge two partial `USAGE` aggregates into one row per user."""
    combined = earlier.unionByName(later)
    return combined.groupBy("user_id").agg(
        *merge_totals_exprs(),
        union_of_labels("muscles").alias("muscles"),
        F.sum("labelled_count").alias("labelled_count"),
    )


def user_summary(usage: DataFrame, customers: DataFrame) -> DataFrame:
    """Build a summary row for each customer that has usage data."""
    profiles = customers.select(col("id").alias("user_id"), *PROFILE_COLUMNS)
    return profiles.join(usage, "user_id").select(
        *profiles.columns,
        col("signal_count").alias("total_signals"),
        mean_duration().alias("avg_signal_duration_sec"),
        mean_amplitude().alias("avg_signal_amplitude"),
        "max_frequency",
        "last_signal_time",
        array_join("muscles", ",").alias("unique_muscles_used"),
        col("labelled_count").alias("muscle_usage_count"),
    )
