"""Data quality checks for the stored tables and the telemetry feed."""

import operator
from collections.abc import Iterable, Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    first,
    length,
    lit,
    nullif,
    when,
)

from myolake.functions.text import fold_case_and_accents, strip
from myolake.functions.times import UNSET_TIMESTAMP, to_micros, micros_between, utc_date
from myolake.operators.dimension import VERSION_ORDER_COLUMNS, get_current_versions
from myolake.operators.ordering import max_row_per_key, with_preceding_max
from myolake.operators.skew import lookup_join
from myolake.schemas import UNSIGNED_MAX
from myolake.session import materialize


def any_null(columns: Iterable[str]) -> Column:
    """Build a rule that flags rows where any of the columns is null."""
    return _any(col(name).isNull() for name in columns)


def any_outside_uint32(columns: Iterable[str]) -> Column:
    """Build a rule that flags rows where any of the columns is outside the uint32 range."""
    return _any(~col(name).between(0, UNSIGNED_MAX) for name in columns)


def any_too_long(max_lengths: Mapping[str, int]) -> Column:
    """Build a rule that flags rows where any column exceeds its maximum length in code points."""
    return _any(length(name) > max_length for name, max_length in max_lengths.items())


def count_violations(df: DataFrame, table_name: str, **rules: Column) -> DataFrame:
    """Count the rows checked and the violations for each named rule in a single scan."""
    counts = df.agg(
        F.count("*").alias("rows_checked"),
        *(count_if(is_violation).alias(name) for name, is_violation in rules.items()),
    )
    return _unpivot_rule_counts(counts, table_name, list(rules))


def count_key_violations(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Count rows with a null or duplicate key, as rule `key` in the `count_violations` format."""
    count = col("count")
    violations = when(col(key).isNull() | (count > 1), count)
    key_counts = df.groupBy(key).count()
    counts = key_counts.agg(
        F.sum(count).alias("rows_checked"), F.sum(violations).alias("key")
    )
    return _unpivot_rule_counts(counts.fillna(0), table_name, ["key"])


def find_orphan_users(
    signals: DataFrame, customers: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return users with signals who are missing from the CRM or not live in the dimension."""
    user_stats = (
        signals.filter(col("user_id").isNotNull())
        .groupBy(col("user_id").alias("id"))
        .agg(
            F.count("*").alias("signal_count"),
            F.min("signal_time").alias("first_signal_time"),
            F.max("signal_time").alias("last_signal_time"),
        )
    )
    current = get_current_versions(
        versions.select("id", *VERSION_ORDER_COLUMNS, "is_deleted")
    )
    is_deleted = col("is_deleted") == 1
    state = when(is_deleted, "deleted").when(~is_deleted, "live").otherwise("absent")
    return (
        user_stats.join(customers.select("id", lit(True).alias("in_crm")), "id", "left")
        .join(current, "id", "left")
        .select(
            col("id").alias("user_id"),
            col("in_crm").isNotNull().alias("in_crm"),
            state.alias("dimension_state"),
            "signal_count",
            "first_signal_time",
            "last_signal_time",
        )
        .filter("NOT in_crm OR dimension_state != 'live'")
    )


def summarize_arrival_delays(signals: DataFrame) -> DataFrame:
    """Count signals, and the earlier user-days they reopen, per load date and delay class."""
    event_time = nullif("signal_time", lit(UNSET_TIMESTAMP))
    delay = micros_between(event_time, "loaded_at")
    delay_class = (
        when(delay.isNull(), "untimed")
        .when(delay < 0, "ahead")
        .when(delay <= to_micros(timedelta(hours=1)), "hour")
        .when(delay <= to_micros(timedelta(days=1)), "day")
        .when(delay <= to_micros(timedelta(days=7)), "week")
        .otherwise("older")
    )
    load_date = utc_date("loaded_at")
    is_late = utc_date(event_time) < load_date
    user_days = count_distinct(
        when(is_late, col("user_id")), when(is_late, utc_date(event_time))
    )
    return signals.groupBy(
        load_date.alias("load_date"), delay_class.alias("delay_class")
    ).agg(F.count("*").alias("signal_count"), user_days.alias("reopened_user_days"))


def summarize_change_arrivals(versions: DataFrame) -> DataFrame:
    """Count in-order, re-sent and out-of-order customer versions per arrival date.

    A version is re-sent if its id and `seq` have arrived before. Otherwise it is out of order
    (`overtaken`) if a higher `seq` for the same id arrived earlier.
    """
    arrivals = materialize(
        versions.groupBy("id", *VERSION_ORDER_COLUMNS).agg(
            F.count("*").alias("versions")
        )
    )
    first_arrivals = arrivals.groupBy("id", "seq").agg(
        F.min("updated_at").alias("updated_at")
    )
    arrival_keys = ["id", "updated_at"]
    max_seq = arrivals.groupBy(*arrival_keys).agg(F.max("seq").alias("highest"))
    preceding_max_seq = with_preceding_max(
        max_seq, "highest_before", "highest", *arrival_keys
    )
    arrival_date = utc_date("updated_at").alias("arrival_date")
    is_out_of_order = coalesce(col("seq") < col("highest_before"), lit(False))
    classified = lookup_join(
        first_arrivals, preceding_max_seq, arrival_keys, "inner"
    ).select(arrival_date, is_out_of_order.alias("overtaken"))
    return (
        classified.unionByName(
            arrivals.select(arrival_date, "versions"), allowMissingColumns=True
        )
        .groupBy("arrival_date")
        .agg(
            F.sum("versions").alias("versions"),
            count_if(~col("overtaken")).alias("in_order"),
            count_if("overtaken").alias("overtaken"),
            (F.sum("versions") - F.count("overtaken")).alias("resent"),
        )
    )


def compare_daily_feed(daily: DataFrame, signals: DataFrame) -> DataFrame:
    """Reconcile per-user signal counts between the daily feed and the raw signals, by date."""
    keys = ["user_id", "report_date"]
    corrections = daily.select(*keys, "created_at", "total_signals")
    reported = max_row_per_key(corrections, keys, ["created_at"])
    actual = (
        signals.dropna(subset=["user_id", "signal_time"])
        .groupBy("user_id", utc_date("signal_time").alias("report_date"))
        .count()
    )
    feed_count = col("total_signals")
    raw_count = col("count")
    return (
        reported.join(actual, keys, "full")
        .groupBy("report_date")
        .agg(
            count_if(feed_count == raw_count).alias("users_agreeing"),
            count_if(feed_count != raw_count).alias("users_differing"),
            count_if(raw_count.isNull()).alias("users_only_in_feed"),
            count_if(feed_count.isNull()).alias("users_only_in_signals"),
            F.sum(feed_count).alias("reported_signals"),
            F.sum(raw_count).alias("stored_signals"),
        )
        .fillna(0)
    )


def find_label_variants(signals: DataFrame) -> DataFrame:
    """Find prosthesis and muscle labels that differ from another only in case, accents or padding.

    Reports compare labels exactly, so each variant is counted separately from its `usual_label`,
    the spelling with the most signals. The comparison runs on aggregated label counts only.
    """
    label_columns = ["prosthesis_type", "muscle_group"]
    counts = (
        signals.groupBy(*label_columns)
        .count()
        .unpivot("count", label_columns, "label_kind", "label")
        .groupBy("label_kind", "label")
        .agg(F.sum("count").alias("signal_count"))
    )
    label_window = Window.partitionBy(
        "label_kind", fold_case_and_accents(strip(col("label")))
    )
    canonical_label = first("label").over(
        label_window.orderBy(desc("signal_count"), "label")
    )
    return counts.withColumn("usual_label", canonical_label).filter(
        "label != usual_label"
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def _unpivot_rule_counts(
    counts: DataFrame, table_name: str, rules: list[str]
) -> DataFrame:
    unpivoted = counts.unpivot("rows_checked", rules, "rule_name", "violations")
    with_table_name = unpivoted.withColumn("table_name", lit(table_name))
    return with_table_name.select(
        "table_name", "rule_name", "rows_checked", "violations"
    )
