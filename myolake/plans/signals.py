"""Jobs that analyze muscle activity and sensor health from EMG signals."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from myolake.operators.amplitudes import (
    amplitude_percentiles,
    amplitude_trends,
    sigma_clipped_baselines,
    find_outlier_signals,
)
from myolake.operators.muscles import (
    find_frequent_itemsets,
    compute_muscle_shares,
    number_activations,
    count_transitions,
)
from myolake.operators.sensors import detect_clock_faults, rank_devices
from myolake.operators.sessions import sessionize
from myolake.sources.inputs import read_table


def muscle_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user's muscle activations in time order, including repeats, with no length cap."""
    return number_activations(read_table(spark, data_dir, "emg_signals"))


def muscle_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's muscle distribution with that of all users of that prosthesis type."""
    return compute_muscle_shares(read_table(spark, data_dir, "emg_signals"))


def muscle_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count muscle-to-muscle transitions within sessions, for each prosthesis type."""
    return count_transitions(read_table(spark, data_dir, "emg_signals"))


def frequent_muscle_sets(
    spark: SparkSession, data_dir: str, *, one_in: int = 100
) -> DataFrame:
    """Find frequent itemsets of muscles used in a session, with minimum support `1 / one_in`."""
    sessions = sessionize(read_table(spark, data_dir, "emg_signals"), with_muscles=True)
    return find_frequent_itemsets(sessions, one_in)


def amplitude_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress amplitude on time per user and muscle to detect weak muscles or worn electrodes."""
    return amplitude_trends(read_table(spark, data_dir, "emg_signals"))


def amplitude_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amplitude outliers per user and muscle using the median absolute deviation."""
    return find_outlier_signals(read_table(spark, data_dir, "emg_signals"))


def approx_signal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amplitude percentiles for each prosthesis type and muscle.

    The results are exact: amplitudes have low cardinality, so a histogram outperforms a sketch.
    """
    return amplitude_percentiles(read_table(spark, data_dir, "emg_signals"))


def robust_amplitude_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sigma-clipped calibration baseline for each prosthesis type and muscle."""
    return sigma_clipped_baselines(read_table(spark, data_dir, "emg_signals"))


def detect_faulty_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank devices for maintenance by indicators of a stuck, saturated or drifting sensor."""
    return rank_devices(read_table(spark, data_dir, "emg_signals"))


def detect_worn_readout_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank older devices, whose signals are read out only at clinic visits, for maintenance."""
    return rank_devices(read_table(spark, data_dir, "readout_signals"))


def device_clock_faults(
    spark: SparkSession, data_dir: str, *, tolerance_seconds: int = 60
) -> DataFrame:
    """List devices with null, unset or future timestamps, and whether the fault is ongoing."""
    signals = read_table(spark, data_dir, "emg_signals")
    return detect_clock_faults(signals, timedelta(seconds=tolerance_seconds))
