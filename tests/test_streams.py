"""Streaming jobs match the batch result regardless of input order, crashes and restarts.

The malformed messages and lines in this file are synthetic test data.
"""

import json
import random
import time
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from myolake import tables
from myolake.operators.changes import (
    route_envelopes,
    versions_from_envelopes,
    versions_from_messages,
)
from myolake.plans import access, changes, changes_sql, loads, monitors
from myolake.schemas import CUSTOMER_VERSION
from myolake.sources.csv_files import relativize_file_names, stream_signal_lines
from myolake.sources.inputs import read_table
from myolake.sources.table import Table
from myolake.streaming.runner import StreamRunner
from myolake.streaming.signals import ingest_lines
from tests.awkward_tables import make_edge_case_tables
from tests.expected import EXPECTED, STREAMED_TABLES
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    parse_utc,
    collect_by_key,
    create_input_df,
    collect_sorted_rows,
    run_sql,
    signal,
    version,
    write_tables,
)


def write_shuffled_tables(data_dir: Path, streamed_tables: list[str]) -> str:
    """Write the edge-case tables in random row order, with three files per streamed table."""
    for name, rows in make_edge_case_tables().items():
        random.Random(1).shuffle(rows)
        num_files = 3 if name in streamed_tables else 1
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        (data_dir / f"{name}.parquet" / "_SUCCESS").touch()
        for part in range(num_files):
            path = data_dir / f"{name}.parquet" / f"{part}.parquet"
            pq.write_table(create_arrow_table(name, rows[part::num_files]), path)
    return str(data_dir)


def count_committed_batches(output_dir: str) -> int:
    return len(list(Path(output_dir).glob("checkpoints/*/commits/[0-9]*")))


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_matches_batch_result_after_out_of_order_input_and_crash(
    spark, tmp_path, monkeypatch, job
):
    data_dir = write_shuffled_tables(tmp_path, STREAMED_TABLES[job])
    output_dir = str(tmp_path / "out")
    original_commit = Table._commit

    def crash_after_commit(table, head, folders, progress=None, **details):
        original_commit(table, head, folders, progress, **details)
        if progress and count_committed_batches(output_dir) == 1:
            raise RuntimeError("crash before Spark has recorded the batch")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash"
    ):
        patch.setattr(Table, "_commit", crash_after_commit)
        job(spark, data_dir, output_dir=output_dir)
    assert count_committed_batches(output_dir) == 1

    assert_matches_sql(
        job(spark, data_dir, output_dir=output_dir), EXPECTED[job], data_dir
    )
    assert count_committed_batches(output_dir) == 3


def test_stream_resumes_after_manual_stop(spark, tmp_path, monkeypatch):
    data_dir = write_shuffled_tables(tmp_path, ["emg_signals"])
    output_dir = str(tmp_path / "out")
    job = loads.dedupe_signals_stream

    def stop_after_one_batch(query):
        while query.isActive and not count_committed_batches(output_dir):
            time.sleep(0.02)
        query.stop()

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StreamingQuery, "awaitTermination", stop_after_one_batch)
        job(spark, data_dir, output_dir=output_dir)
    assert_matches_sql(
        job(spark, data_dir, output_dir=output_dir), EXPECTED[job], data_dir
    )


def test_single_file_is_fully_replayed_in_arrival_order(spark, tmp_path, warehouse):
    rows = [signal(day, loaded=f"2024-01-{day}") for day in (28, 10, 19, 11, 19, 27)]
    data_dir = write_tables(tmp_path, emg_signals=rows)
    batches = []
    inbox = warehouse.inbox("all", data_dir, "emg_signals", ["user_id"])
    stream_df = next(inbox.deliveries()).stream()
    runner = StreamRunner(warehouse.checkpoint("all"))
    query = runner.for_each_batch(
        stream_df, lambda batch_df, _: batches.append(collect_sorted_rows(batch_df))
    )
    query.awaitTermination()
    assert batches == [[(10,), (11,)], [(19,), (19,)], [(27,), (28,)]]


def test_late_signals_retract_and_split_alerts_from_previous_run(
    spark, tmp_path, warehouse
):
    def compute_alert_intervals(rows):
        data_dir = write_tables(tmp_path, emg_signals=rows)
        alerts_df = monitors.device_silence_stream(
            spark, data_dir, output_dir=warehouse.root
        )
        return [
            (start.day, end and end.day)
            for _, start, end, _ in collect_sorted_rows(alerts_df)
        ]

    initial_signals = [signal(time=f"2024-01-{day}") for day in (10, 15, 25)]
    late_signals = [
        signal(time=f"2024-01-{day}", loaded="2024-01-31") for day in (13, 20, 29)
    ]
    assert compute_alert_intervals(initial_signals) == [(10, 15), (15, 25), (25, None)]
    assert compute_alert_intervals(initial_signals + late_signals) == [
        (15, 20),
        (20, 25),
        (25, 29),
    ]
    assert count_committed_batches(warehouse.root) == 2


def test_country_usage_reflects_customer_updates_deletes_and_reinserts(
    spark, tmp_path, warehouse
):
    steps = [
        (version(1, 1, "2024-01-01"), [("DE", 1, 1, 2, 20)]),
        (version(1, 2, "2024-01-02", country="FR"), [("FR", 1, 1, 2, 20)]),
        (version(1, 3, "2024-01-03", deleted=1), []),
        (version(1, 4, "2024-01-04", country=None), [(None, 1, 1, 2, 20)]),
    ]
    version_log = []
    for change, expected in steps:
        version_log.append(change)
        data_dir = write_tables(
            tmp_path, emg_signals=[signal()] * 2, customer_versions=version_log
        )
        totals_df = monitors.country_usage_two_streams(
            spark, data_dir, output_dir=warehouse.root
        )
        assert collect_sorted_rows(totals_df) == expected


def test_new_signals_are_enriched_from_updated_version_log(spark, tmp_path, warehouse):
    version_log = [version(1, 2), version(2, 2)]
    new_versions = [
        version(1, 3, country="FR"),
        version(2, 1, country="late"),
        version(3, 3),
    ]
    new_signals = [signal(user_id, loaded="2024-01-21") for user_id in (1, 2, 3)]
    for versions, rows in [
        (version_log, [signal()]),
        (version_log + new_versions, [signal(), *new_signals]),
    ]:
        data_dir = write_tables(tmp_path, emg_signals=rows, customer_versions=versions)
        enriched_df = changes.enrich_signals_stream(
            spark, data_dir, output_dir=warehouse.root
        )
    assert collect_sorted_rows(enriched_df, "user_id", "country") == [
        (1, "DE"),
        (1, "FR"),
        (2, "DE"),
        (3, "DE"),
    ]


def test_sign_ins_cover_exactly_24_hours_even_when_they_arrive_late(
    spark, tmp_path, warehouse
):
    request_times = [
        "15 09:59:59",
        "15 10:00:00",
        "16 09:59:59",
        "16 10:00:00",
        "16 23:30:00",
    ]
    requests = [
        (n, parse_utc(f"2024-01-{time}"), "view", 7)
        for n, time in enumerate(request_times)
    ]
    requests += [
        (5, parse_utc("2024-01-15 12:00"), "generate", None),
        (6, parse_utc("2024-01-15"), "purge", 7),
    ]
    login_times = {2: "10:00", 3: "10:00", 1: "23:30"}
    logins = [
        (n, parse_utc(f"2024-01-15 {time}"), '{"crm_user_id": " +07"}')
        for n, time in login_times.items()
    ]
    for available_logins in ([], logins):
        data_dir = write_tables(
            tmp_path, report_requests=requests * 2, identity_claims=available_logins
        )
        audit_df = access.request_sign_in_audit_stream(
            spark, data_dir, output_dir=warehouse.root
        )
    assert collect_sorted_rows(
        audit_df, "request_id", "status", "covering_logins", "login_id"
    ) == [
        (0, "uncovered", 0, None),
        (1, "covered", 2, 3),
        (2, "covered", 3, 1),
        (3, "covered", 1, 1),
        (4, "uncovered", 0, None),
        (5, "refused", 0, None),
    ]


def test_rerun_preserves_changes_applied_from_topic(spark, awkward_dir, warehouse):
    for _ in range(2):
        dimension_df = changes.maintain_customer_dim(
            spark, awkward_dir, output_dir=warehouse.root
        )
    assert_matches_sql(dimension_df, changes_sql.DIMENSION_AFTER_MESSAGES, awkward_dir)


def test_removes_duplicates_across_restarts(spark, tmp_path, warehouse):
    original_rows = [signal(), signal(None, None, None)]
    resent_rows = [
        row | {"loaded_at": parse_utc("2024-12-31")}
        for row in [*original_rows, signal(2), signal(2)]
    ]
    for rows in (original_rows, original_rows + resent_rows):
        data_dir = write_tables(tmp_path, emg_signals=rows)
        deduplicated_df = loads.dedupe_signals_stream(
            spark, data_dir, output_dir=warehouse.root
        )
    assert collect_sorted_rows(deduplicated_df, "user_id") == [(None,), (1,), (2,)]


def test_incremental_load_ingests_only_new_files(spark, tmp_path, warehouse):
    lines = [("b.csv", 1, ",,,,,,"), ("a.csv", 1, ",,,,,,"), ("a.csv", 2, "cut")]
    for rows in (lines[:1], lines):
        data_dir = write_tables(tmp_path, signal_csv_lines=rows)
        load_summary_df = loads.ingest_signal_files_stream(
            spark, data_dir, output_dir=warehouse.root
        )
    counts = collect_sorted_rows(load_summary_df, "file_name", "loaded", "bad_shape")
    assert counts == [("a.csv", 1, 1), ("b.csv", 1, 0)]


def test_running_stream_ingests_csv_files_on_arrival(spark, tmp_path, warehouse):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    signals = warehouse.table(tables.INGESTED_SIGNALS)
    quarantine = warehouse.table(tables.QUARANTINED_LINES)
    runner = StreamRunner(
        warehouse.checkpoint("live"), every=timedelta(milliseconds=200)
    )
    query = ingest_lines(
        stream_signal_lines(spark, str(landing_dir)), signals, quarantine, runner
    )
    try:
        for name, content in {
            "a.csv": "1,,,,,,\n",
            "b.csv": "2,,,,,,\n3,,,,,,soon\n",
        }.items():
            (tmp_path / name).write_text(content)
            (tmp_path / name).rename(landing_dir / name)
            query.processAllAvailable()
    finally:
        query.stop()
    loaded_df, rejected_df = (
        relativize_file_names(table.read(), str(landing_dir))
        for table in (signals, quarantine)
    )
    assert collect_sorted_rows(loaded_df, "file_name", "user_id") == [
        ("a.csv", 1),
        ("b.csv", 2),
    ]
    assert collect_sorted_rows(rejected_df) == [("b.csv", "3,,,,,,soon", "bad_time")]


def test_rejected_lines_are_quarantined_with_their_text_and_reason(
    spark, tmp_path, warehouse
):
    reason_by_line = {
        '{"id": 1': "not_a_json_object",
        '{"id": "1", "seq": 1}': "bad_id",
        '{"id": 1}': "bad_seq",
        '{"id": 1, "seq": 1, "age": "adult"}': "bad_age",
    }
    message = (
        1,
        parse_utc("2024-01-28"),
        "\n \n".join([*reason_by_line, '{"id": 1, "seq": 1}']),
    )
    data_dir = write_tables(tmp_path, customer_messages=[message])
    dimension_df = changes.maintain_customer_dim(
        spark, data_dir, output_dir=warehouse.root
    )
    quarantined_df = warehouse.table(tables.QUARANTINED_CHANGES).read()
    assert (
        dict(collect_sorted_rows(quarantined_df, "raw_text", "reason"))
        == reason_by_line
    )
    assert collect_sorted_rows(dimension_df, "id") == [(1,)]


def test_cdc_messages_contain_row_and_change_metadata(spark, data_dir):
    routed_df = changes.capture_changes_stream(spark, data_dir)
    expected_sql = (
        f"SELECT {', '.join(routed_df.columns[:-1])} FROM ({changes_sql.CAPTURED_ROWS})"
    )
    assert_matches_sql(routed_df.drop("message"), expected_sql, data_dir)

    messages = collect_by_key(routed_df, "envelope_id")
    for row in run_sql(changes_sql.CAPTURED_ROWS, data_dir).to_pylist():
        cdc_metadata = {
            "op": row["op"],
            "seq": row["seq"],
            "__deleted": json.dumps(row["deleted"]),
        }
        message = messages[row["envelope_id"]]["message"]
        expected = json.loads(row["doc"], parse_float=Decimal) | cdc_metadata
        assert "\n" not in message
        assert json.loads(message, parse_float=Decimal) == expected
        assert len(json.loads(message, object_pairs_hook=list)) == len(expected)


@pytest.mark.parametrize("clash", ["", '"seq": 1.5, '])
def test_cdc_messages_preserve_numeric_precision(spark, clash):
    row_fields = r'"amount": 1234567890123456.78, "more": [7.0, -1e400, 0.10], "note": "\" 1.50 \\"'
    source = '{"schema": "public", "table": "orders", "lsn": 5}'
    envelope = f'{{"after": {{{clash}{row_fields}}}, "source": {source}, "op": "c"}}'
    routed_df = route_envelopes(
        create_input_df(
            spark, "change_envelopes", [(1, parse_utc("2024-01-30"), envelope)]
        )
    )
    expected = json.loads(f"{{{row_fields}}}", parse_float=str) | {"op": "c", "seq": 5}
    assert json.loads(routed_df.first().message, parse_float=str) == expected | {
        "__deleted": "false"
    }


def test_cdc_stream_resumes_and_partitions_output_by_topic(spark, tmp_path, warehouse):
    envelopes = make_edge_case_tables()["change_envelopes"]
    for rows in (envelopes[:20], envelopes):
        data_dir = write_tables(tmp_path, change_envelopes=rows)
        changes.capture_changes_stream(spark, data_dir, output_dir=warehouse.root)

    actual_df = spark.read.parquet(warehouse.path("topics"))
    expected_df = route_envelopes(read_table(spark, data_dir, "change_envelopes"))
    assert collect_sorted_rows(actual_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )
    assert sorted(
        path.name for path in Path(warehouse.path("topics")).glob("topic=*")
    ) == [
        "topic=dbz.public.customers",
        "topic=dbz.public.orders",
        "topic=dbz.quarantine",
    ]
    quarantined_rows = collect_sorted_rows(
        actual_df.filter("topic = 'dbz.quarantine'"), "envelope_id", "message"
    )
    assert quarantined_rows == [
        (envelope_id, text) for envelope_id, _, text in envelopes[1:4]
    ]


def test_versions_from_topic_messages_match_versions_from_envelopes(spark, awkward_dir):
    envelopes_df = read_table(spark, awkward_dir, "change_envelopes")
    topic_df = route_envelopes(envelopes_df).filter("topic = 'dbz.public.customers'")
    messages_df = topic_df.join(envelopes_df, "envelope_id").selectExpr(
        "envelope_id AS message_id", "captured_at AS arrived_at", "message AS payload"
    )
    envelope_versions, message_versions = (
        collect_sorted_rows(
            decoded_df.filter("reason IS NULL"), *CUSTOMER_VERSION.names
        )
        for decoded_df in (
            versions_from_envelopes(envelopes_df),
            versions_from_messages(messages_df),
        )
    )
    assert envelope_versions and envelope_versions == message_versions
