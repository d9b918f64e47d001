"""End-to-end tests that ingest feeds into an empty input directory and run jobs on it.

All customers, malformed lines and connection settings are synthetic.
"""

import json
import os
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from myolake import cli, feeds
from myolake.plans import bucket, customers, days, loads, marts, reports
from myolake.sources.catalog import list_tables
from myolake.sources.inputs import read_table
from myolake.sources.table import discover_table
from tests.support import (
    create_arrow_table,
    parse_utc,
    make_customer,
    day,
    create_input_df,
    collect_sorted_rows,
    write_tables,
)

HEADER = "id,name,email,age,gender,country,address,phone\n"


def line(user_id: int, time: str = "10:00") -> str:
    return f"{user_id},hand,Biceps,100,10,1.25,2024-01-15 {time}:00\n"


@pytest.fixture
def inputs(tmp_path):
    return str(tmp_path / "inputs")


@pytest.fixture
def run(spark, inputs, monkeypatch):
    """Return a CLI runner that uses the test input directory and Spark session."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda command, *options: cli.main(
        [command, "--data-dir", inputs, *map(str, options)]
    )


def test_builds_mart_from_jdbc_and_csv_sources(
    spark, run, database_url, landing, tmp_path
):
    crm_df = create_input_df(
        spark, "crm_customers", [make_customer(1), make_customer(2)]
    )
    crm_df.toDF(*map(str.upper, crm_df.columns)).write.jdbc(database_url, "people")
    (landing / "crm.csv").write_text(f"{HEADER}3,Ann,,,,,,\n")
    (landing / "emg.csv").write_text(line(1) * 2 + line(3))

    run("extract_crm", "--url", database_url, "--table", "people", "--connections", 2)
    for _ in range(2):
        run("load_crm_exports", "--folder", landing / "crm.csv")
        run("load_uploads", "--folder", landing / "emg.csv")
    run("activity_mart_nightly", "--save", tmp_path / "mart")

    mart_df = spark.read.parquet(str(tmp_path / "mart"))
    assert collect_sorted_rows(mart_df, "user_id", "total_signals") == [
        (1, 2),
        (2, 0),
        (3, 1),
    ]


@pytest.mark.parametrize("feed", [feeds.load_uploads, feeds.watch_uploads])
def test_streaming_and_incremental_jobs_process_new_rows(
    spark, inputs, landing, warehouse, feed
):
    def ingest_and_collect_counts():
        feed(spark, inputs, str(landing))
        sessions_df = days.usage_sessions_stream(
            spark, inputs, output_dir=warehouse.root
        )
        mart_df = marts.incremental_mart_refresh(
            spark, inputs, output_dir=warehouse.root
        )
        return collect_sorted_rows(sessions_df, "signal_count"), collect_sorted_rows(
            mart_df, "total_signals"
        )

    create_input_df(spark, "crm_customers", [make_customer(1)]).write.parquet(
        f"{inputs}/crm_customers.parquet"
    )
    assert ingest_and_collect_counts() == ([], [(0,)])
    (landing / "a.csv").write_text(line(1, "10:00") + line(1, "11:00"))
    assert ingest_and_collect_counts() == ([(1,), (1,)], [(2,)])
    (landing / "b.csv").write_text(line(1, "10:30"))
    (landing / "c.csv").write_text("cut\n")
    assert ingest_and_collect_counts() == ([(3,)], [(3,)])


def test_same_named_files_in_different_directories_each_load_once(
    spark, inputs, landing
):
    for user_id in (1, 2):
        (landing / f"day{user_id}").mkdir()
        (landing / f"day{user_id}" / "upload.csv").write_text(line(user_id))
    for folder in ("day1", "day2", "day1", "day*"):
        feeds.load_uploads(spark, inputs, str(landing / folder))
    assert collect_sorted_rows(read_table(spark, inputs, "emg_signals"), "user_id") == [
        (1,),
        (2,),
    ]


def test_watch_uploads_loads_files_with_old_modification_times(spark, inputs, landing):
    (landing / "recent.csv").write_text(line(1))
    feeds.watch_uploads(spark, inputs, str(landing))
    (landing / "restored.csv").write_text(line(2))
    os.utime(landing / "restored.csv", (parse_utc("2024-01-15").timestamp(),) * 2)
    feeds.watch_uploads(spark, inputs, str(landing))
    assert collect_sorted_rows(read_table(spark, inputs, "emg_signals"), "user_id") == [
        (1,),
        (2,),
    ]


@pytest.mark.parametrize(
    ("feed", "table", "start", "record"),
    [
        (feeds.load_uploads, "emg_signals", "", line),
        (feeds.load_crm_exports, "crm_customers", HEADER, "{},Ann,,,,,,\n".format),
    ],
    ids=["uploads", "exports"],
)
def test_reports_file_that_grows_after_load(
    spark, inputs, landing, feed, table, start, record
):
    (landing / "grows.csv").write_text(start + record(1))
    (landing / "stays.csv").write_text(start + record(2) + record(3))
    assert collect_sorted_rows(feed(spark, inputs, str(landing))) == []

    (landing / "grows.csv").write_text(start + record(1) + record(4) + record(5))
    (landing / "new.csv").write_text(start + record(6))
    for _ in range(2):
        rejected_df = feed(spark, inputs, str(landing))
        assert collect_sorted_rows(rejected_df) == [
            (f"file:{landing}/grows.csv", 2, "changed_after_load")
        ]
        assert read_table(spark, inputs, table).count() == 4
        discover_table(spark, f"{inputs}/{table}").compact()


def test_consumes_kafka_topic_once_with_given_settings(
    spark, inputs, landing, monkeypatch
):
    payloads = [
        b'{"id": 1, "seq": 1, "name": "Ann"}\n{"id": 1',
        b'{"id": 1, "seq": 2, "op": "d"}',
    ]
    timestamps = [parse_utc("2024-01-30")] * 2
    records = {
        "partition": [0, 0],
        "offset": [0, 1],
        "timestamp": timestamps,
        "value": payloads,
    }
    topic_df = spark.createDataFrame(pa.table(records))
    topic_df.write.parquet(str(landing / "topic"))
    (landing / "settings.json").write_text(
        json.dumps({"kafka.security.protocol": "SSL"})
    )

    def fake_read_topic(spark, brokers, topic, **settings):
        assert (topic, settings) == (
            "dbz.public.customers",
            {"kafka.security.protocol": "SSL"},
        )
        return spark.readStream.schema(topic_df.schema).parquet(str(landing / "topic"))

    monkeypatch.setattr(feeds, "read_topic", fake_read_topic)
    for _ in range(2):
        quarantined_df = feeds.follow_customer_topic(
            spark, inputs, "broker:9092", settings_file=str(landing / "settings.json")
        )
    assert collect_sorted_rows(quarantined_df) == [("not_a_json_object", 1)]
    compacted_df = customers.compact_customer_dim(spark, inputs)
    assert collect_sorted_rows(
        compacted_df, "id", "is_deleted", "versions_dropped"
    ) == [(1, 1, 1)]


def test_delivery_append_is_idempotent_in_any_order_and_sets_created_at(
    spark, inputs, landing
):
    delivery = create_arrow_table("daily_reports", [day(1), day(2)]).drop_columns(
        "created_at"
    )
    pq.write_table(delivery, landing / "days.parquet")
    started_at = datetime.now(UTC)
    for delivery_number, expected_count in [(4, 2), (4, 2), (3, 4), (3, 4), (4, 4)]:
        receipt_df = feeds.append_daily_delivery(
            spark, inputs, str(landing), delivery_number
        )
        assert collect_sorted_rows(receipt_df, "table_name", "row_count") == [
            ("daily_reports", expected_count)
        ]
    assert min(
        collect_sorted_rows(read_table(spark, inputs, "daily_reports"), "created_at")
    ) >= (started_at,)
    assert collect_sorted_rows(
        reports.monthly_usage_reports(spark, inputs), "days_reported"
    ) == [(1,), (1,)]


def test_imports_existing_report_bucket(spark, inputs, landing):
    (landing / "report_5.json").write_text('{"username": "Ann"}')
    feeds.import_report_bucket(spark, inputs, str(landing))
    assert list_tables(spark, inputs) == ["stored_reports"]
    assert collect_sorted_rows(
        bucket.read_stored_reports(spark, inputs), "username"
    ) == [("Ann",)]


def test_lists_violations_for_rejected_export(spark, inputs, landing):
    (landing / "a.csv").write_text(f'{HEADER}1,"two\nlines",,,,,,\n2,,,adult,,,,\n')
    rejected_df = feeds.load_crm_exports(spark, inputs, str(landing))
    assert collect_sorted_rows(rejected_df) == [
        (f"file:{landing}/a.csv", 1, "age_format")
    ]
    violations_df = loads.customer_csv_violations(spark, inputs, folder=str(landing))
    assert collect_sorted_rows(violations_df) == [("a.csv", 3, "age_format")]


def test_feed_raises_instead_of_shadowing_existing_input_table(
    spark, tmp_path, landing
):
    with pytest.raises(FileExistsError, match="emg_signals.parquet"):
        feeds.load_uploads(spark, write_tables(tmp_path), str(landing))


def test_cli_parses_optional_trigger_interval():
    command = ["watch_uploads", "--data-dir", "in", "--folder", "landing"]
    assert cli.build_parser().parse_args(command).every is None
    assert cli.build_parser().parse_args(
        [*command, "--every", "90"]
    ).every == timedelta(seconds=90)
