"""Regression model that predicts control accuracy from daily usage."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log1p,
    nanvl,
)

from myolake.operators.skew import lookup_join
from myolake.session import materialize

# Shrink each user's offset toward zero, as if they had this many extra days with zero residual.
_PRIOR_DAYS = 2

# Log-transformed daily usage features, mapped to their source columns.
_USAGE_FEATURES = {
    "log_signals": "total_signals",
    "log_duration": "avg_duration",
    "log_sessions": "session_count",
}

# Bins per factor of e, so that values in the same bin are within about 10% of each other.
_BIN_DENSITY = 10


@dataclass(frozen=True)
class AccuracyModel:
    """A regression on prosthesis usage, plus a per-user offset that captures skill.

    The offsets scale with the number of users, so they are stored in a table, not the regression.
    """

    regression: LinearRegressionModel
    offsets: DataFrame

    @classmethod
    def train(cls, daily: DataFrame) -> Self:
        """Train on the daily rows that have an accuracy between 0 and 1.

        Days with similar usage are binned and averaged into one weighted training row per bin.
        If there are no valid rows, the model predicts 0.5 for every user.
        """
        labelled = _with_usage_features(daily.filter(col("avg_accuracy").between(0, 1)))
        by_bin = labelled.groupBy(
            *(floor(col(name) * _BIN_DENSITY) for name in _USAGE_FEATURES)
        )
        means = (avg(name).alias(name) for name in (*_USAGE_FEATURES, "avg_accuracy"))
        train_df = materialize(by_bin.agg(*means, count("*").alias("days")))
        if train_df.isEmpty():
            zeros = (f"0D AS {name}" for name in _USAGE_FEATURES)
            train_df = daily.sparkSession.range(1).selectExpr(
                *zeros, "0.5D avg_accuracy", "1 days"
            )
        estimator = LinearRegression(
            labelCol="avg_accuracy", weightCol="days", solver="normal", regParam=1e-4
        )
        regression = estimator.fit(
            train_df.withColumn("features", array_to_vector(array(_regression_terms())))
        )
        residual = col("avg_accuracy") - _fitted(regression)
        offset = (F.sum(residual) / (count("*") + _PRIOR_DAYS)).alias("offset")
        return cls(regression, materialize(labelled.groupBy("user_id").agg(offset)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model that `save` wrote to `path`."""
        regression = LinearRegressionModel.load(f"{path}/regression")
        return cls(regression, spark.read.parquet(f"{path}/offsets"))

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.regression.save(f"{path}/regression")
        self.offsets.write.parquet(f"{path}/offsets")

    def predict(self, daily: DataFrame) -> DataFrame:
        """Add `predicted_accuracy`, clamped to [0, 1]. Users unseen in training get no offset."""
        with_offsets = lookup_join(daily, self.offsets, ["user_id"], "left")
        raw_prediction = _fitted(self.regression) + coalesce("offset", lit(0.0))
        prediction = _clamp(raw_prediction, 1).alias("predicted_accuracy")
        return _with_usage_features(with_offsets).select(*daily.columns, prediction)


def _with_usage_features(daily: DataFrame) -> DataFrame:
    def log_transform(name: str) -> Column:
        return log1p(_clamp(nanvl(col(name).cast("double"), lit(0.0)), 1e9))

    return daily.withColumns(
        {feature: log_transform(name) for feature, name in _USAGE_FEATURES.items()}
    )


def _regression_terms() -> list[Column]:
    features = [col(name) for name in _USAGE_FEATURES]
    return features + [feature * feature for feature in features]


def _fitted(regression: LinearRegressionModel) -> Column:
    """Return the prediction as a column expression, which avoids building a vector per row."""
    weights = regression.coefficients.toArray().tolist()
    return sum(
        (w * term for w, term in zip(weights, _regression_terms())),
        lit(regression.intercept),
    )


def _clamp(value: Column, upper_bound: float) -> Column:
    return least(greatest(value, lit(0.0)), lit(float(upper_bound)))
