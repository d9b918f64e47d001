"""Usage profiles: clusters of users with a similar volume and intensity of prosthesis use."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, log1p

from myolake.operators.signal_totals import amplitude_sum, mean_amplitude

_FEATURES = ("signal_count", "avg_duration", "avg_amplitude", "avg_frequency")


def build_usage_features(signals: DataFrame) -> DataFrame:
    """Return each user's count of valid signals and their mean duration, amplitude and frequency."""
    valid_signals = signals.filter(
        "user_id IS NOT NULL"
        " AND signal_duration >= 0 AND signal_amplitude >= 0 AND signal_frequency >= 0"
    )
    totals = valid_signals.groupBy("user_id").agg(
        count("*").alias("amplitude_count"),
        amplitude_sum(),
        avg("signal_duration").alias("avg_duration"),
        avg("signal_frequency").alias("avg_frequency"),
    )
    derived_columns = {
        "signal_count": col("amplitude_count"),
        "avg_amplitude": mean_amplitude(),
    }
    return totals.withColumns(derived_columns).select("user_id", *_FEATURES)


def train_profiles(
    features: DataFrame, num_profiles: int = 4, seed: int = 1
) -> PipelineModel:
    """Fit k-means on the standardized log features. The last stage holds the cluster centres."""
    stages = [
        StandardScaler(inputCol="logarithms", outputCol="features", withMean=True),
        KMeans(
            k=num_profiles, seed=seed, maxIter=100, tol=0.01, predictionCol="profile_id"
        ),
    ]
    return Pipeline(stages=stages).fit(_with_log_features(features))


def assign_profiles(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add the `profile_id` of the nearest cluster centre."""
    return model.transform(_with_log_features(features)).select(
        *features.columns, "profile_id"
    )


def _with_log_features(features: DataFrame) -> DataFrame:
    return features.withColumn(
        "logarithms", array_to_vector(array(*map(log1p, _FEATURES)))
    )
