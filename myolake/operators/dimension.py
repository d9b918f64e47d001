"""The customer dimension: current versions, SCD Type 2 history, and CRM reconciliation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat_ws, lit, struct, when

from myolake.functions.times import utc_date
from myolake.operators.ordering import (
    preceding_rows_window,
    max_row_per_key,
    with_preceding_max,
    with_next_time,
)
from myolake.operators.skew import SALT, count_by_key, lookup_join, salt_hot_keys
from myolake.schemas import CUSTOMER_ATTRIBUTES, SIGNAL
from myolake.session import materialize

# Versions are ordered by position in the CRM's change log; arrival time only breaks ties.
VERSION_ORDER_COLUMNS = ("seq", "updated_at")

# Customer attributes used to enrich signals.
PROFILE_COLUMNS = ("name", "age", "gender", "email", "country")


def get_current_versions(versions: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest version of each id, which may be a delete."""
    return max_row_per_key(versions, ["id"], VERSION_ORDER_COLUMNS, **aggregates)


def drop_deleted(current_versions: DataFrame) -> DataFrame:
    """Filter out deleted customers. Expects one version per id."""
    return current_versions.filter(col("is_deleted") != 1).drop("is_deleted")


def get_live_customers(versions: DataFrame) -> DataFrame:
    """Return the latest version of each customer, excluding deleted customers."""
    return drop_deleted(get_current_versions(versions))


def enrich_signals(
    signals: DataFrame, customers: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Inner join `signals` to `customers` to add the `PROFILE_COLUMNS`.

    `counts` is an optional precomputed `count_by_key` of the signals by user.
    """
    profiles = customers.select(col("id").alias("user_id"), *PROFILE_COLUMNS)
    return lookup_join(
        signals.select(*SIGNAL.names), profiles, ["user_id"], "inner", counts
    )


def build_validity_periods(versions: DataFrame) -> DataFrame:
    """Build one SCD Type 2 row per continuous period in which a customer existed unchanged.

    The version in effect at a given time is the latest one that had arrived by then. `valid_to`
    is exclusive, and null for an open period.
    """
    arrivals = _latest_version_per_arrival(versions, CUSTOMER_ATTRIBUTES)
    timeline = with_preceding_max(arrivals, "previous", "version", "id", "updated_at")
    changes = timeline.filter(
        (col("previous").isNull() | (col("version.seq") >= col("previous.seq")))
        & ~col("version.state").eqNullSafe(col("previous.state"))
    ).select("id", col("updated_at").alias("valid_from"), "version.state")
    periods = with_next_time(changes, "valid_to", "id", "valid_from")
    return periods.filter("state IS NOT NULL").select(
        "id", "valid_from", "valid_to", "state.*"
    )


def join_signals_as_of(
    signals: DataFrame,
    versions: DataFrame,
    attributes: tuple[str, ...] = CUSTOMER_ATTRIBUTES,
) -> DataFrame:
    """Add the customer's state, log position and `attributes` as of each signal's timestamp.

    Signals and versions are sorted into one timeline per user and day, so no signal is joined to
    more than one version. Hot (user, day) keys are salted, with that day's versions replicated
    for each salt value.
    """
    keys = ["user_id", "_day"]
    dated_signals = signals.withColumn("_day", utc_date("signal_time"))
    user_days = materialize(count_by_key(dated_signals, keys))
    day_versions = _versions_by_day(
        _latest_version_per_arrival(versions, attributes), user_days.select(*keys)
    )
    dated_signals, day_versions = salt_hot_keys(
        dated_signals, day_versions, keys, user_days
    )

    is_signal = col("version").isNull()
    running_window = (
        Window.partitionBy(*keys, SALT)
        .orderBy("signal_time", is_signal)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    timeline = dated_signals.unionByName(day_versions, allowMissingColumns=True)
    joined = timeline.withColumn(
        "in_force", F.max("version").over(running_window)
    ).filter(is_signal)
    state = (
        when(col("in_force").isNull(), "unknown")
        .when(col("in_force.state").isNull(), "deleted")
        .otherwise("live")
    )
    return joined.select(
        *signals.columns,
        state.alias("customer_state"),
        col("in_force.seq").alias("version_seq"),
        "in_force.state.*",
    )


def find_dimension_drift(customers: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the ids that differ between the CRM and the dimension, with the type of mismatch."""
    crm = customers.select("id", struct(*CUSTOMER_ATTRIBUTES).alias("crm"))
    dimension = get_current_versions(versions)
    differing_columns = concat_ws(
        ",",
        *(when(~col(f"crm.{a}").eqNullSafe(col(a)), a) for a in CUSTOMER_ATTRIBUTES),
    )
    is_deleted = col("is_deleted") == 1
    finding = (
        when(is_deleted.isNull(), "missing")
        .when(col("crm").isNull(), when(~is_deleted, "extra"))
        .when(is_deleted, "wrongly_deleted")
        .when(differing_columns != "", "different")
    )
    compared = crm.join(dimension, "id", "full").withColumn("finding", finding)
    return compared.filter(col("finding").isNotNull()).select(
        "id",
        "finding",
        when(col("finding") == "different", differing_columns).alias(
            "differing_columns"
        ),
    )


def _latest_version_per_arrival(
    versions: DataFrame, attributes: tuple[str, ...]
) -> DataFrame:
    """Return the latest `version` per id and arrival time. Its `state` is null for a delete."""
    state = when(col("is_deleted") != 1, struct(*attributes))
    version = struct(*VERSION_ORDER_COLUMNS, state.alias("state"))
    return versions.groupBy("id", "updated_at").agg(F.max(version).alias("version"))


def _versions_by_day(arrivals: DataFrame, user_days: DataFrame) -> DataFrame:
    """Return each day's arrivals, plus the version in effect at the start of each of `user_days`.

    The carried-forward versions have a null `signal_time`.
    """
    intraday_versions = arrivals.select(
        col("id").alias("user_id"),
        utc_date("updated_at").alias("_day"),
        col("updated_at").alias("signal_time"),
        "version",
    )
    requested_days = user_days.withColumn("wanted", lit(True))
    daily_max = (
        intraday_versions.unionByName(requested_days, allowMissingColumns=True)
        .groupBy("user_id", "_day")
        .agg(F.max("version").alias("version"), bool_or("wanted").alias("wanted"))
    )
    day_start = daily_max.withColumn(
        "version", F.max("version").over(preceding_rows_window(["user_id"], "_day"))
    )
    carried_forward = day_start.filter(col("wanted") & col("version").isNotNull()).drop(
        "wanted"
    )
    return intraday_versions.unionByName(carried_forward, allowMissingColumns=True)
