"""Tests for the activity mart, user summary and daily rollup, including failures and reruns."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error

from myolake import tables
from myolake.batch.marts import merge_into_days, merge_into_totals, rebuild_mart
from myolake.operators.dimension import get_current_versions, get_live_customers
from myolake.operators.sessions import build_daily_rows, sessionize
from myolake.operators.summary import add_usage, usage_by_user, user_summary
from myolake.plans import DEFAULT_AS_OF, days
from myolake.sources.table import Progress
from tests.support import (
    parse_utc,
    make_customer,
    create_input_df,
    collect_sorted_rows,
    signal,
    version,
    write_tables,
)

CUSTOMERS = [
    make_customer(1, "41.90", name="Ann"),
    make_customer(2, None, name="Пётр", country="RU"),
    make_customer(3, name="Sam", email=None, country="NA"),
]
SIGNALS = [
    signal(1, "2024-01-15 10:00:00", "1.25", muscle_group="Triceps"),
    signal(1, "2024-01-15 10:30:00", "2.50", signal_frequency=300, signal_duration=20),
    signal(
        1, "2024-01-15 11:00:01", "3.75", muscle_group="Triceps", signal_duration=60
    ),
    signal(2, "2024-01-16 00:00:00", "0.50", muscle_group="Бицепс", signal_duration=5),
    signal(9, "2024-01-16 09:00:00"),
]


@pytest.fixture
def customers(spark):
    return create_input_df(spark, "crm_customers", CUSTOMERS)


@pytest.fixture
def signals(spark):
    return create_input_df(spark, "emg_signals", SIGNALS)


def test_failed_rebuild_preserves_previous_mart(spark, warehouse, customers, signals):
    mart_table = warehouse.table(tables.ACTIVITY_MART)
    rebuild_mart(customers, signals, mart_table)
    previous_rows = collect_sorted_rows(mart_table.read())

    with pytest.raises(ValueError, match="no customers"):
        rebuild_mart(create_input_df(spark, "crm_customers", []), signals, mart_table)
    with pytest.raises(Exception, match="max_frequency is too large"):
        rebuild_mart(
            customers,
            create_input_df(spark, "emg_signals", [signal(signal_frequency=2**31)]),
            mart_table,
        )
    assert collect_sorted_rows(mart_table.read()) == previous_rows

    rebuild_mart(customers, signals, mart_table)
    assert collect_sorted_rows(mart_table.read()) == previous_rows


def test_incremental_refresh_is_atomic_and_idempotent(spark, warehouse):
    totals_table = warehouse.table(tables.MART_TOTALS)
    first_progress = Progress("w", 1)
    second_progress = Progress("w", 2)
    initial_df = create_input_df(
        spark, "emg_signals", [signal(), signal(signal_duration=20)]
    )
    merge_into_totals(initial_df, totals_table, first_progress)
    late_df = create_input_df(
        spark, "emg_signals", [signal(time="2023-12-01", signal_duration=60)]
    )

    failing_df = late_df.withColumn("signal_duration", raise_error("lost").cast("long"))
    with pytest.raises(Exception, match="lost"):
        merge_into_totals(failing_df, totals_table, second_progress)
    assert collect_sorted_rows(totals_table.read(), "signal_count") == [(2,)]

    for batch_df, progress in [
        (late_df, second_progress),
        (late_df, second_progress),
        (initial_df, first_progress),
    ]:
        merge_into_totals(batch_df, totals_table, progress)
    stored_rows = collect_sorted_rows(
        totals_table.read(), "signal_count", "duration_sum", "last_signal_time"
    )
    assert stored_rows == [(3, 90, parse_utc("2024-01-15 10:00"))]


def test_summary_weights_signals_equally_and_includes_late_arriving_customers(spark):
    batches = [
        create_input_df(spark, "emg_signals", rows)
        for rows in (SIGNALS[:2], SIGNALS[2:])
    ]
    versions = [version(1, 1), version(1, 2), version(2, 3, deleted=1), version(2, 1)]
    versions += [version(9, 4)]
    customers_df = get_live_customers(
        create_input_df(spark, "customer_versions", versions)
    )
    summary_df = user_summary(add_usage(*map(usage_by_user, batches)), customers_df)
    assert collect_sorted_rows(
        summary_df, "user_id", "avg_signal_duration_sec", "unique_muscles_used"
    ) == [
        (1, 30.0, "Biceps,Triceps"),
        (9, 10.0, "Biceps"),
    ]


def test_dimension_compaction_is_idempotent(spark):
    change_log = [
        version(1, 2),
        version(1, 2),
        version(1, 1, "2024-01-09"),
        version(2, 1, deleted=1),
    ]
    compacted_df = get_current_versions(
        create_input_df(spark, "customer_versions", change_log)
    )
    assert collect_sorted_rows(compacted_df, "id", "seq", "is_deleted") == [
        (1, 2, 0),
        (2, 1, 1),
    ]
    assert collect_sorted_rows(
        get_current_versions(compacted_df)
    ) == collect_sorted_rows(compacted_df)


@pytest.mark.parametrize(
    ("minutes", "sizes"), [(29, [1, 1, 1]), (30, [2, 1]), (31, [3])]
)
def test_gap_equal_to_threshold_continues_session(signals, minutes, sizes):
    sessions_df = sessionize(signals.filter("user_id = 1"), timedelta(minutes=minutes))
    assert collect_sorted_rows(sessions_df, "session_no", "signal_count") == list(
        enumerate(sizes, 1)
    )


def test_daily_rows_average_optional_accuracy_column(signals):
    scored_df = signals.withColumn("hit", (col("signal_duration") > 5).cast("int"))
    daily_df = build_daily_rows(scored_df, DEFAULT_AS_OF, accuracy="hit")
    metrics = collect_sorted_rows(
        daily_df, "user_id", "session_count", "avg_duration", "avg_accuracy"
    )
    assert metrics == [(1, 2, 45.0, 1.0), (2, 1, 5.0, 0.0), (9, 1, 10.0, 1.0)]


def test_daily_rollup_is_partitioned_by_date_and_idempotent(
    spark, awkward_dir, tmp_path
):
    first_run_df = days.daily_rollup(spark, awkward_dir, output_dir=str(tmp_path))
    rerun_df = days.daily_rollup(spark, awkward_dir, output_dir=str(tmp_path))
    assert collect_sorted_rows(rerun_df) == collect_sorted_rows(first_run_df)
    partition_dirs = {Path(file).parent.name for file in rerun_df.inputFiles()}
    assert partition_dirs == {
        f"report_date={day}" for (day,) in collect_sorted_rows(rerun_df, "report_date")
    }


def test_merge_rerun_with_later_as_of_reports_same_actions(spark, tmp_path, warehouse):
    user_load_days = [(1, 20), (2, 20), (2, 30), (3, 30)]
    rows = [signal(user_id, loaded=f"2024-01-{day}") for user_id, day in user_load_days]
    data_dir = write_tables(tmp_path, emg_signals=rows)
    for as_of in (DEFAULT_AS_OF, DEFAULT_AS_OF + timedelta(minutes=5)):
        merged_df = days.merge_late_signals_daily(
            spark, data_dir, output_dir=warehouse.root, as_of=as_of
        )
        actions = dict(collect_sorted_rows(merged_df, "user_id", "merge_action"))
        assert actions == {1: "kept", 2: "updated", 3: "inserted"}


def test_late_signal_merges_sessions_and_touches_only_its_partition(
    spark, warehouse, signals
):
    daily_table = warehouse.table(tables.MERGED_DAILY_REPORTS)
    merge_into_days(signals, daily_table, DEFAULT_AS_OF, Progress("w", 1))
    unaffected_files = {
        file: file.read_bytes()
        for file in Path(daily_table.path).glob("*/*-16/*.parquet")
    }
    for file, content in unaffected_files.items():
        file.write_bytes(bytes(len(content)))
    late_df = create_input_df(
        spark, "emg_signals", [signal(1, "2024-01-15 10:45", muscle_group="Soleus")]
    )
    for _ in range(2):
        merge_into_days(late_df, daily_table, DEFAULT_AS_OF, Progress("w", 2))
    for file, content in unaffected_files.items():
        file.write_bytes(content)

    _, _, upserted_dir = daily_table.folders()
    assert unaffected_files and upserted_dir.endswith("report_date=2024-01-15")
    assert collect_sorted_rows(
        spark.read.parquet(f"{daily_table.path}/{upserted_dir}"), "user_id"
    ) == [(1,)]
    assert collect_sorted_rows(
        daily_table.read(), "user_id", "session_count", "avg_duration", "muscle_groups"
    ) == [
        (1, 1, 100.0, "Biceps,Soleus,Triceps"),
        (2, 1, 5.0, "Бицепс"),
        (9, 1, 10.0, "Biceps"),
    ]
