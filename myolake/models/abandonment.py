"""Churn model: the risk that a recently active user sends no signal in the next two weeks."""

from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, lit, log, log1p

from myolake.functions.times import to_micros, micros_between
from myolake.session import materialize

LOOKBACK = timedelta(days=28)
HORIZON = timedelta(days=14)

_FEATURES = [
    "days_silent",
    "missed_days",
    "log_active_days",
    "last_week_days",
    "log_signals",
]


def build_activity_features(signals: DataFrame, cutoff: datetime) -> DataFrame:
    """Build features for each recently active user, using only signals loaded before `cutoff`."""
    recent = _filter_as_of(signals, cutoff).filter(
        col("user_id").isNotNull() & (col("signal_time") >= cutoff - LOOKBACK)
    )
    age_days = micros_between("signal_time", lit(cutoff)) / to_micros(timedelta(days=1))
    daily = recent.groupBy("user_id", ceil(age_days).alias("days_ago")).agg(
        count("*").alias("signals"), F.min(age_days).alias("age")
    )
    days_since_last_signal = F.min("age")
    active_days = count("*")
    # Inactivity is a stronger churn indicator for users who used to be active every day.
    activity_rate = active_days / (F.max("days_ago") - F.min("days_ago") + 7)
    return daily.groupBy("user_id").agg(
        F.sum("signals").alias("recent_signals"),
        days_since_last_signal.alias("days_silent"),
        log1p(days_since_last_signal * activity_rate).alias("missed_days"),
        log(active_days).alias("log_active_days"),
        count_if(col("days_ago") <= 7).alias("last_week_days"),
        log(F.sum("signals")).alias("log_signals"),
    )


def with_lapsed_label(
    users: DataFrame, signals: DataFrame, cutoff: datetime
) -> DataFrame:
    """Add `lapsed`: whether the user has no `signal_time` within the horizon after `cutoff`."""
    in_horizon = signals.filter(
        (col("signal_time") >= cutoff) & (col("signal_time") < cutoff + HORIZON)
    )
    retained_users = (
        in_horizon.select("user_id").distinct().withColumn("lapsed", lit(False))
    )
    return users.join(retained_users, "user_id", "left").fillna({"lapsed": True})


def train_risk_model(signals: DataFrame, cutoff: datetime) -> PipelineModel:
    """Train on features as of one horizon before `cutoff`, so the labels are known by `cutoff`.

    If the training data lacks either class, fall back to ranking users by days of inactivity.
    """
    history = _filter_as_of(signals, cutoff)
    train_cutoff = cutoff - HORIZON
    train_df = materialize(
        with_lapsed_label(
            build_activity_features(history, train_cutoff), history, train_cutoff
        )
    )
    if train_df.select("lapsed").distinct().count() < 2:
        fallback_sql = f"SELECT *, days_silent / {LOOKBACK.days} AS risk FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=fallback_sql)])
    stages = [
        VectorAssembler(inputCols=_FEATURES, outputCol="features"),
        LogisticRegression(regParam=0.01, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        train_df.withColumn("label", col("lapsed").cast("double"))
    )


def predict_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add a `risk` score between 0 and 1 to the output of `build_activity_features`."""
    scored = model.transform(features)
    if "risk" not in scored.columns:
        scored = scored.withColumn("risk", vector_to_array("probability")[1])
    return scored.select(*features.columns, "risk")


def _filter_as_of(signals: DataFrame, cutoff: datetime) -> DataFrame:
    return signals.filter((col("loaded_at") < cutoff) & (col("signal_time") < cutoff))
