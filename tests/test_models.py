"""Tests for models and estimates, evaluated on holdout data or synthetic ground truth."""

import math
import random
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, explode, lit, sequence

from myolake.models.abandonment import predict_risk, build_activity_features
from myolake.models.accuracy import AccuracyModel
from myolake.models.muscle_labels import MuscleModel
from myolake.models.volume import daily_volumes, forecast_week
from myolake.operators.sensors import rank_devices
from myolake.operators.usage import approx_count_active_users
from myolake.plans import predictions
from myolake.sources.inputs import read_table
from tests.support import (
    assert_matches_sql,
    parse_utc,
    collect_by_key,
    day,
    create_input_df,
    collect_sorted_rows,
    run_sql,
    sample_dir,
    signal,
    write_tables,
)

CUTOFF_DATE = "2024-01-18"
JOBS = [
    predictions.classify_muscle_group,
    predictions.predict_daily_accuracy,
    predictions.abandonment_risk,
    predictions.cluster_usage_profiles,
    predictions.forecast_signal_volume,
]


@pytest.fixture
def sample():
    return sample_dir("sf0.01")


def query_metrics(sql, data_dir, result):
    [row] = run_sql(sql, data_dir, result=result).to_pylist()
    return row.values()


def get_saved_model_path(warehouse) -> str:
    [model_dir] = Path(warehouse.path("models")).glob("*/*")
    return str(model_dir)


@pytest.mark.parametrize("job", JOBS)
def test_models_handle_edge_cases_and_empty_input(spark, awkward_dir, empty_dir, job):
    result = job(spark, awkward_dir)
    empty_result = job(spark, empty_dir)
    predicted = collect_sorted_rows(result, result.columns[-1])
    assert predicted and (None,) not in predicted
    assert empty_result.isEmpty() and empty_result.dtypes == result.dtypes


@pytest.mark.parametrize("job", JOBS[:4])
def test_saved_model_reproduces_predictions(spark, awkward_dir, warehouse, job):
    original = collect_sorted_rows(job(spark, awkward_dir, output_dir=warehouse.root))
    model_dir = get_saved_model_path(warehouse)
    rescored = collect_sorted_rows(
        job(spark, awkward_dir, output_dir=warehouse.root, model_dir=model_dir)
    )
    assert [row[-1] for row in rescored] == [row[-1] for row in original]
    assert get_saved_model_path(warehouse) == model_dir


def test_no_holdout_predicts_future_with_null_actuals(spark, awkward_dir):
    risk = predictions.abandonment_risk(spark, awkward_dir, held_out_days=0)
    assert set(
        collect_sorted_rows(risk.selectExpr("lapsed", "risk BETWEEN 0 AND 1"))
    ) == {(None, True)}
    forecast = predictions.forecast_signal_volume(spark, awkward_dir, held_out_days=0)
    next_week = {(date(2024, 2, day_of_month), None) for day_of_month in range(1, 8)}
    assert (
        set(collect_sorted_rows(forecast, "load_date", "actual_signals")) == next_week
    )


def test_muscle_classifier_beats_prosthesis_type_baseline(spark, sample, warehouse):
    result = predictions.classify_muscle_group(spark, sample, output_dir=warehouse.root)
    holdout_sql = f"SELECT * EXCLUDE (loaded_at) FROM emg_signals WHERE loaded_at >= '{CUTOFF_DATE}'"
    assert_matches_sql(result.drop("predicted_muscle"), holdout_sql, sample)
    model_errors, baseline_errors = query_metrics(
        f"""SELECT count_if(predicted_muscle <> muscle_group), count_if(guess <> muscle_group)
        FROM result JOIN (
            SELECT prosthesis_type AS kind, mode(muscle_group) AS guess
            FROM emg_signals WHERE loaded_at < '{CUTOFF_DATE}' GROUP BY kind
        ) ON kind IS NOT DISTINCT FROM prosthesis_type""",
        sample,
        result,
    )
    assert model_errors < baseline_errors / 3

    unlabelled = result.drop("muscle_group", "predicted_muscle")
    rescored = MuscleModel.load(spark, get_saved_model_path(warehouse)).predict(
        unlabelled
    )
    assert collect_sorted_rows(rescored) == collect_sorted_rows(
        result.drop("muscle_group")
    )


def test_holdout_muscle_labels_do_not_leak_into_training(spark, tmp_path):
    holdout_rows = [
        signal(muscle_group="Soleus", prosthesis_type="new", signal_frequency=None)
    ] * 9
    data_dir = write_tables(
        tmp_path, emg_signals=[signal(loaded="2024-01-17"), *holdout_rows]
    )
    result = predictions.classify_muscle_group(spark, data_dir)
    assert collect_sorted_rows(result, "predicted_muscle") == [("Biceps",)] * 9


def test_returns_all_holdout_rows_without_labelled_training_data(spark, tmp_path):
    signals = [signal(loaded="2024-01-17", muscle_group=None), signal(), signal()]
    daily_reports = [day(1, avg_accuracy=None), day(1, CUTOFF_DATE)]
    data_dir = write_tables(tmp_path, emg_signals=signals, daily_reports=daily_reports)
    muscles = predictions.classify_muscle_group(spark, data_dir)
    assert collect_sorted_rows(muscles, "predicted_muscle") == [(None,)] * 2
    accuracy = predictions.predict_daily_accuracy(spark, data_dir)
    assert collect_sorted_rows(accuracy, "predicted_accuracy") == [(0.5,)]


def test_muscle_model_scales_to_high_cardinality_labels(spark, without_broadcasts):
    signals = create_input_df(spark, "emg_signals", [signal(prosthesis_type=None)])
    train_df = signals.withColumn(
        "n", explode(sequence(lit(1), lit(20_000)))
    ).withColumns(
        dict.fromkeys(["muscle_group", "prosthesis_type"], col("n").cast("string"))
    )
    model = MuscleModel.train(train_df)
    assert model.counts.count() == 4 * 20_000
    assert collect_sorted_rows(
        model.predict(train_df.where("n = 123")), "predicted_muscle"
    ) == [("123",)]


def test_accuracy_model_beats_mean_baseline(spark, sample, warehouse):
    result = predictions.predict_daily_accuracy(
        spark, sample, output_dir=warehouse.root
    )
    holdout_sql = f"FROM daily_reports WHERE report_date >= '{CUTOFF_DATE}'"
    expected_sql = f"SELECT * EXCLUDE (muscle_groups, created_at) {holdout_sql}"
    assert_matches_sql(result.drop("predicted_accuracy"), expected_sql, sample)
    model_mse, baseline_mse = query_metrics(
        f"""SELECT avg((predicted_accuracy - avg_accuracy) ** 2), avg((avg_accuracy - (
            SELECT avg(avg_accuracy) FROM daily_reports WHERE report_date < '{CUTOFF_DATE}')) ** 2)
        FROM result""",
        sample,
        result,
    )
    assert math.sqrt(model_mse / baseline_mse) < 0.7

    extreme_rows = [
        day(-1, avg_duration=value, total_signals=-5)
        for value in (math.nan, math.inf, 0)
    ]
    model = AccuracyModel.load(spark, get_saved_model_path(warehouse))
    scored = model.predict(create_input_df(spark, "daily_reports", extreme_rows))
    predicted = collect_sorted_rows(scored, "predicted_accuracy")
    assert len(predicted) == 3 and all(0 <= value <= 1 for (value,) in predicted)


def test_holdout_accuracy_does_not_leak_into_training(spark, tmp_path):
    rows = [day(1, avg_accuracy=0.5), day(1, CUTOFF_DATE, avg_accuracy=1.0)]
    result = predictions.predict_daily_accuracy(
        spark, write_tables(tmp_path, daily_reports=rows)
    )
    assert collect_sorted_rows(result, "predicted_accuracy") == [(0.5,)]


def test_risk_ranks_lapsed_users_higher_without_data_leakage(
    spark, sample, tmp_path, warehouse
):
    result = predictions.abandonment_risk(spark, sample)
    expected_sql = f"""
        SELECT user_id,
            count(*) FILTER (loaded_at < '{CUTOFF_DATE}' AND signal_time < '{CUTOFF_DATE}'
                AND signal_time >= '2023-12-21') AS recent_signals,
            NOT bool_or(signal_time >= '{CUTOFF_DATE}' AND signal_time < '2024-02-01') AS lapsed
        FROM emg_signals WHERE user_id IS NOT NULL GROUP BY user_id HAVING recent_signals > 0"""
    assert_matches_sql(result.drop("risk"), expected_sql, sample)
    scored = result.toPandas()
    n_lapsed = scored.lapsed.sum()
    n_active = (~scored.lapsed).sum()
    auc = (scored.risk.rank()[scored.lapsed].sum() - n_lapsed * (n_lapsed + 1) / 2) / (
        n_lapsed * n_active
    )
    assert auc > 0.75 and scored.risk.between(0, 1).all()

    history = run_sql(
        f"FROM emg_signals WHERE loaded_at < '{CUTOFF_DATE}' AND signal_time < '{CUTOFF_DATE}'",
        sample,
    )
    history_dir = write_tables(tmp_path, emg_signals=history.to_pylist())
    predictions.abandonment_risk(spark, history_dir, output_dir=warehouse.root)
    features = build_activity_features(
        read_table(spark, history_dir, "emg_signals"), parse_utc(CUTOFF_DATE)
    )
    history_scores = predict_risk(
        PipelineModel.load(get_saved_model_path(warehouse)), features
    )
    expected = pytest.approx(
        dict(collect_sorted_rows(result, "user_id", "risk")), abs=1e-6
    )
    assert dict(collect_sorted_rows(history_scores, "user_id", "risk")) == expected


def test_usage_clusters_are_compact_and_centroids_are_saved(spark, sample, warehouse):
    result = predictions.cluster_usage_profiles(
        spark, sample, output_dir=warehouse.root
    )
    features_sql = """
        SELECT user_id, count(*) AS signal_count, avg(signal_duration) AS avg_duration,
            avg(signal_amplitude) AS avg_amplitude, avg(signal_frequency) AS avg_frequency
        FROM emg_signals
        WHERE signal_duration >= 0 AND signal_amplitude >= 0 AND signal_frequency >= 0
        GROUP BY user_id HAVING user_id IS NOT NULL"""
    assert_matches_sql(result.drop("profile_id"), features_sql, sample)

    users = result.toPandas()
    points = np.log1p(users.iloc[:, 1:5].to_numpy(float))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[users.profile_id == profile].mean(axis=0) for profile in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == users.profile_id).mean() > 0.97
    assert ((points - centroids[users.profile_id]) ** 2).sum() < 0.5 * (points**2).sum()
    assert (
        len(
            PipelineModel.load(get_saved_model_path(warehouse))
            .stages[-1]
            .clusterCenters()
        )
        == 4
    )


def test_forecast_beats_trailing_four_week_mean(spark):
    data_dir = sample_dir("sf0.1")
    model_error, baseline_error, actual_count, loaded_count = query_metrics(
        f"""SELECT sum(abs(actual_signals - forecast_signals)), sum(abs(actual_signals - mean)),
            sum(actual_signals),
            (SELECT count(*) FROM emg_signals SEMI JOIN result USING (prosthesis_type)
                WHERE loaded_at >= '{CUTOFF_DATE}' AND loaded_at < '2024-01-25')
        FROM result JOIN (
            SELECT prosthesis_type, count(*) FILTER (loaded_at >= '2023-12-21') / 28 AS mean
            FROM emg_signals WHERE loaded_at < '{CUTOFF_DATE}' GROUP BY ALL) USING (prosthesis_type)""",
        data_dir,
        predictions.forecast_signal_volume(spark, data_dir),
    )
    assert model_error < 0.7 * baseline_error and actual_count == loaded_count


def test_forecast_captures_weekly_seasonality_and_ignores_spikes(spark):
    def forecast(rows):
        volumes = daily_volumes(create_input_df(spark, "emg_signals", rows))
        return [
            count
            for _, _, count in collect_sorted_rows(
                forecast_week(volumes, date(2024, 1, 18))
            )
        ]

    days = [parse_utc("2023-12-04") + timedelta(days=offset) for offset in range(60)]
    regular_rows = [
        signal(loaded=loaded_at, prosthesis_type=prosthesis_type)
        for loaded_at in days
        for prosthesis_type in ["hand", "thigh", "thigh", "thigh"]
        * (2 if loaded_at.weekday() < 5 else 1)
    ]
    spike_rows = [signal(loaded="2024-01-16")] * 500
    assert forecast(regular_rows + spike_rows) == [2, 2, 1, 1, 2, 2, 2] + [
        6,
        6,
        3,
        3,
        6,
        6,
        6,
    ]
    assert forecast([signal(loaded="2024-01-17")] * 4) == [4] * 7


def test_active_user_estimates_are_accurate_and_ignore_duplicates(spark):
    # Ten days with 40,000 users each, half of whom overlap with the previous day.
    signals = spark.range(400_000).selectExpr(
        "id - 20000 * (id DIV 40000) AS user_id",
        "timestamp_seconds(86400 * (1 + id DIV 40000)) AS signal_time",
    )
    estimates = collect_sorted_rows(
        approx_count_active_users(signals).drop("signal_count")
    )
    for elapsed_days, (_, *approx_counts) in enumerate(estimates, 1):
        exact_counts = [
            20_000 * (min(elapsed_days, window_days) + 1) for window_days in (1, 7, 28)
        ]
        assert approx_counts == pytest.approx(exact_counts, rel=0.03)
    duplicated = signals.union(signals).repartition(5)
    assert (
        collect_sorted_rows(approx_count_active_users(duplicated).drop("signal_count"))
        == estimates
    )


def test_injected_sensor_faults_are_ranked_first_and_classified(spark):
    rng = random.Random(1)
    amplitude_fns = {
        "stuck": lambda step, baseline: 2.57 if step > 60 else baseline,
        "saturated": lambda step, baseline: 999.99 if step % 2 else baseline,
        "drifting": lambda step, baseline: baseline * math.exp(-step / 100),
        "spiky": lambda step, baseline: 15 * baseline if step == 50 else baseline,
        "new muscle": lambda step, baseline: 4 * baseline if step >= 100 else baseline,
        **{f"sound {i}": lambda step, baseline: baseline for i in range(10)},
    }
    rows = []
    for user_id, (scenario, amplitude_fn) in enumerate(amplitude_fns.items()):
        for step in range(200):
            time = parse_utc("2024-01-01") + timedelta(
                days=step // 10, minutes=step % 10
            )
            muscle = "Soleus" if scenario == "new muscle" and step >= 100 else "Biceps"
            amplitude = f"{amplitude_fn(step, rng.lognormvariate(1, 0.25)):.2f}"
            rows.append(signal(user_id, time, amplitude, muscle_group=muscle))
    rows += [signal(100)] * 500 + [
        signal(101, amplitude="-1"),
        signal(None),
        signal(102, None),
    ]

    devices = collect_by_key(rank_devices(create_input_df(spark, "emg_signals", rows)))

    faulty = [devices.pop(user_id) for user_id in range(3)]
    assert [device["suspected_fault"] for device in faulty] == [
        "stuck",
        "saturated",
        "drifting",
    ]
    assert {device["service_rank"] for device in faulty} == {1, 2, 3}
    assert min(device["fault_score"] for device in faulty) > 0.4
    assert max(device["fault_score"] for device in devices.values()) < 0.02
    assert devices.keys() == {*range(3, 15), 100, 101}


def test_detects_single_stuck_sensor_and_low_saturation_ceiling(spark):
    rng = random.Random(2)
    amplitude_fns = [
        lambda step, baseline: 2.57 if step % 2 else baseline,
        lambda step, baseline: 9.5 if step % 2 and step > 80 else baseline,
        lambda step, baseline: 60 if step % 50 == 0 else min(baseline, 5),
        *[lambda step, baseline: baseline] * 20,
    ]
    rows = []
    for user_id, amplitude_fn in enumerate(amplitude_fns):
        for step in range(200):
            time = parse_utc("2024-01-01") + timedelta(
                days=step // 10, minutes=17 * (step % 10)
            )
            amplitude = f"{amplitude_fn(step, rng.lognormvariate(1.68, 0.25)):.2f}"
            rows.append(
                signal(
                    user_id,
                    time,
                    amplitude,
                    muscle_group=["Biceps", "Soleus"][step % 2],
                )
            )
    rows += [signal(99, "2024-01-15 10:00"), signal(99, "2024-01-15 10:20")] * 300

    devices = collect_by_key(rank_devices(create_input_df(spark, "emg_signals", rows)))

    faulty = [devices.pop(user_id) for user_id in range(3)]
    detected_faults = [
        (device["suspected_fault"], device["ceiling"]) for device in faulty
    ]
    assert detected_faults == [("stuck", None), ("stuck", None), ("saturated", 5)]
    assert min(device["fault_score"] for device in faulty) > 0.4
    assert {device["suspected_fault"] for device in devices.values()} == {None}
