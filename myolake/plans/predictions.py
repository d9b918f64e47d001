"""Model training and scoring jobs.

The predictive jobs exclude the `held_out_days` before `as_of` from training, so their output
shows each prediction alongside the actual value. With no holdout period, the risk scores and the
forecast cover future dates, and actual values that are not yet known are null.

Models are saved under `models/` in the output directory. If `model_dir` points to a saved model,
the job scores with that model instead of training a new one.
"""

import logging
from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from myolake.functions.times import datetime_to_utc_date
from myolake.models.abandonment import (
    HORIZON,
    predict_risk,
    build_activity_features,
    train_risk_model,
    with_lapsed_label,
)
from myolake.models.accuracy import AccuracyModel
from myolake.models.muscle_labels import MuscleModel
from myolake.models.profiles import (
    assign_profiles,
    train_profiles,
    build_usage_features,
)
from myolake.models.volume import daily_volumes, forecast_week
from myolake.plans import DEFAULT_AS_OF
from myolake.schemas import BOOLEAN, INT
from myolake.session import materialize
from myolake.sources.inputs import read_table
from myolake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

HELD_OUT_DAYS = 14


def classify_muscle_group(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    held_out_days: int = HELD_OUT_DAYS,
) -> DataFrame:
    """Predict each recent signal's muscle group from its measurements to impute or check labels."""
    signals = read_table(spark, data_dir, "emg_signals")
    is_held_out = col("loaded_at") >= as_of - timedelta(days=held_out_days)
    if model_dir:
        model = MuscleModel.load(spark, model_dir)
    else:
        model = MuscleModel.train(signals.filter(~is_held_out))
        _save_model(model, Warehouse(spark, output_dir), "muscle_labels")
    return model.predict(signals.filter(is_held_out).drop("loaded_at"))


def predict_daily_accuracy(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    held_out_days: int = HELD_OUT_DAYS,
) -> DataFrame:
    """Predict recent daily accuracy to impute missing values and detect underperforming days."""
    daily = read_table(spark, data_dir, "daily_reports").drop(
        "muscle_groups", "created_at"
    )
    is_held_out = col("report_date") >= datetime_to_utc_date(
        as_of - timedelta(days=held_out_days)
    )
    if model_dir:
        model = AccuracyModel.load(spark, model_dir)
    else:
        model = AccuracyModel.train(daily.filter(~is_held_out))
        _save_model(model, Warehouse(spark, output_dir), "accuracy")
    return model.predict(daily.filter(is_held_out))


def abandonment_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    held_out_days: int = HELD_OUT_DAYS,
) -> DataFrame:
    """Score each recently active user's risk of not using their prosthesis for two weeks."""
    signals = read_table(spark, data_dir, "emg_signals")
    cutoff = as_of - timedelta(days=held_out_days)
    if model_dir:
        model = PipelineModel.load(model_dir)
    else:
        model = train_risk_model(signals, cutoff)
        _save_model(model, Warehouse(spark, output_dir), "abandonment")
    scored = predict_risk(model, build_activity_features(signals, cutoff))
    if cutoff + HORIZON <= as_of:
        scored = with_lapsed_label(scored, signals, cutoff)
    else:
        scored = scored.withColumn("lapsed", lit(None).cast(BOOLEAN))
    return scored.select("user_id", "recent_signals", "lapsed", "risk")


def cluster_usage_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    profiles: int = 4,
) -> DataFrame:
    """Cluster users into profiles by the volume and intensity of their prosthesis usage."""
    features = materialize(
        build_usage_features(read_table(spark, data_dir, "emg_signals"))
    )
    if features.isEmpty():
        return features.withColumn("profile_id", lit(None).cast(INT))
    if model_dir:
        model = PipelineModel.load(model_dir)
    else:
        model = train_profiles(features, profiles)
        _save_model(model, Warehouse(spark, output_dir), "profiles")
    return assign_profiles(model, features)


def forecast_signal_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    held_out_days: int = HELD_OUT_DAYS,
) -> DataFrame:
    """Forecast a week of daily signal volume for each prosthesis type, for capacity planning."""
    volumes = materialize(daily_volumes(read_table(spark, data_dir, "emg_signals")))
    join_keys = ["prosthesis_type", "load_date"]
    forecast = forecast_week(
        volumes, datetime_to_utc_date(as_of - timedelta(days=held_out_days))
    )
    actual = when(
        col("load_date") < datetime_to_utc_date(as_of), coalesce("signals", lit(0))
    )
    joined = forecast.join(volumes, join_keys, "left")
    return joined.select(*join_keys, actual.alias("actual_signals"), "forecast_signals")


def _save_model(
    model: PipelineModel | AccuracyModel | MuscleModel, warehouse: Warehouse, name: str
) -> None:
    model_dir = warehouse.new_path(f"models/{name}")
    model.save(model_dir)
    log.info("Saved the model to %s", model_dir)
