"""Naive Bayes classifier that predicts muscle group from prosthesis type and signal measurements.

Measurements are binned, so spikes and missing values get their own bins instead of distorting
a mean. Signals with the same type and bins get the same prediction, so each combination is scored
once. Labels are free text with unbounded cardinality, so the model is a table of counts that is
applied with a join.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    lit,
    log,
    log1p,
    posexplode,
    struct,
    xxhash64,
)

from myolake.operators.skew import lookup_join
from myolake.session import materialize

_FEATURE_BIN_COLUMNS = ["type_bin", "frequency_bin", "duration_bin", "amplitude_bin"]
_BIN_KEY_COLUMNS = ["feature", "bin"]

# Bins per factor of e, so that each bin is about 10% wider than the previous one.
_BIN_DENSITY = 10

# Sentinel bin for measurements that are missing, zero or negative.
_INVALID_BIN = -1000

# Additive smoothing: the pseudocount per label and bin, and the approximate bin count per feature.
_SMOOTHING = 0.01
_BINS = 2000

# A label is a candidate for a bin if it accounts for at least one in this many of its signals.
_TYPICAL = 200


@dataclass(frozen=True)
class MuscleModel:
    """Signal counts by `muscle_group`: `in_bin` per `feature` and `bin`, and `in_all` in total."""

    counts: DataFrame

    @classmethod
    def train(cls, signals: DataFrame) -> Self:
        """Train on the signals that have a `muscle_group` label."""
        labelled = _with_feature_bins(signals.filter(col("muscle_group").isNotNull()))
        joint_counts = materialize(
            labelled.groupBy(*_FEATURE_BIN_COLUMNS, "muscle_group").count()
        )
        label_counts = joint_counts.groupBy("muscle_group").agg(
            F.sum("count").alias("in_all")
        )
        by_bin = _explode_feature_bins(joint_counts).groupBy(
            "muscle_group", *_BIN_KEY_COLUMNS
        )
        bin_counts = by_bin.agg(F.sum("count").alias("in_bin"))
        return cls(
            materialize(
                lookup_join(bin_counts, label_counts, ["muscle_group"], "inner")
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model that `save` wrote to `path`."""
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.counts.write.parquet(path)

    def predict(self, signals: DataFrame) -> DataFrame:
        """Add `predicted_muscle` to every signal, ignoring any existing label.

        The candidates are the labels typical of any of the signal's bins, however rare overall.
        A signal with no candidates gets the most frequent label, or null if the model is empty.
        """
        binned = _with_feature_bins(signals)
        feature_bins = _explode_feature_bins(
            materialize(binned.select(*_FEATURE_BIN_COLUMNS).distinct())
        )
        bin_labels = lookup_join(
            feature_bins, self._typical_labels(), _BIN_KEY_COLUMNS, "inner"
        )
        candidates = _explode_feature_bins(
            materialize(
                bin_labels.select(*_FEATURE_BIN_COLUMNS, "muscle_group").distinct()
            )
        )
        with_counts = lookup_join(
            candidates, self.counts, ["muscle_group", *_BIN_KEY_COLUMNS], "inner"
        )
        scores = with_counts.groupBy(
            *_FEATURE_BIN_COLUMNS, "muscle_group", "in_all"
        ).agg(F.sum(log1p(col("in_bin") / _SMOOTHING)).alias("evidence"))
        base_score = log("in_all") - len(_FEATURE_BIN_COLUMNS) * log(
            col("in_all") + _SMOOTHING * _BINS
        )
        best_labels = scores.groupBy(*_FEATURE_BIN_COLUMNS).agg(
            _best(F.round(base_score + col("evidence"), 9))
        )
        most_frequent_label = self.counts.agg(_best(col("in_all"))).first()[0]
        prediction = coalesce("best", lit(most_frequent_label)).alias(
            "predicted_muscle"
        )
        return lookup_join(binned, best_labels, _FEATURE_BIN_COLUMNS, "left").select(
            *signals.columns, prediction
        )

    def _typical_labels(self) -> DataFrame:
        bin_sizes = self.counts.groupBy(_BIN_KEY_COLUMNS).agg(
            F.sum("in_bin").alias("bin_size")
        )
        is_typical = col("in_bin") * _TYPICAL >= col("bin_size")
        with_bin_sizes = lookup_join(self.counts, bin_sizes, _BIN_KEY_COLUMNS, "inner")
        return with_bin_sizes.filter(is_typical).select(
            "muscle_group", *_BIN_KEY_COLUMNS
        )


def _best(score: Column) -> Column:
    return F.max(struct(score, "muscle_group"))["muscle_group"].alias("best")


def _explode_feature_bins(df: DataFrame) -> DataFrame:
    return df.select(
        "*", posexplode(array(*_FEATURE_BIN_COLUMNS)).alias(*_BIN_KEY_COLUMNS)
    )


def _with_feature_bins(signals: DataFrame) -> DataFrame:
    def to_log_bin(name: str) -> Column:
        return coalesce(floor(log(name) * _BIN_DENSITY), lit(_INVALID_BIN))

    measurement_bins = map(
        to_log_bin, ("signal_frequency", "signal_duration", "signal_amplitude")
    )
    return signals.withColumns(
        dict(
            zip(_FEATURE_BIN_COLUMNS, [xxhash64("prosthesis_type"), *measurement_bins])
        )
    )
