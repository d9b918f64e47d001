"""Exactly-once tests for streaming and incremental jobs, across timestamps and table layouts."""

import random
from datetime import timedelta
from itertools import cycle, product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from myolake import feeds, tables
from myolake.plans import changes, changes_sql, days, live, loads, marts
from myolake.schemas import INPUT_TABLES
from myolake.sources import inbox
from myolake.sources.table import TableSpec
from myolake.sources.warehouse import Warehouse
from tests.awkward_tables import make_edge_case_tables
from tests.expected import EXPECTED, STREAMED_TABLES
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    parse_utc,
    create_input_df,
    collect_sorted_rows,
    signal,
    version,
    write_tables,
)

INCREMENTAL_TABLES = STREAMED_TABLES | {
    changes.capture_changes_stream: ["change_envelopes"],
    changes.maintain_customer_dim: ["customer_messages", "customer_versions"],
    marts.incremental_mart_refresh: ["emg_signals"],
    days.merge_late_signals_daily: ["emg_signals"],
}


def rewrite_lone_file(spark, folder: Path, name: str, old: list, new: list) -> None:
    pq.write_table(create_arrow_table(name, new + old), folder / f"{name}.parquet")


def add_file(spark, folder: Path, name: str, old: list, new: list) -> None:
    (folder / f"{name}.parquet").mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table(name, new),
        folder / f"{name}.parquet" / f"[{len(old)}],x.parquet",
    )


def feed_and_compact(spark, folder: Path, name: str, old: list, new: list) -> None:
    table = Warehouse(spark, str(folder)).table(TableSpec(name, INPUT_TABLES[name]))
    table.append(create_input_df(spark, name, new).coalesce(1))
    table.compact()


LAYOUTS = [rewrite_lone_file, add_file, feed_and_compact]


def split_rows_randomly(name: str, rows: list) -> tuple[list, list]:
    """Split rows randomly into two batches. CSV lines are split by file to keep files intact."""
    if name == "signal_csv_lines":
        first_batch_files = sorted({file_name for file_name, *_ in rows})[1::2]
        return [r for r in rows if r[0] in first_batch_files], [
            r for r in rows if r[0] not in first_batch_files
        ]
    random.Random(1).shuffle(rows)
    return rows[::2], rows[1::2]


class JobStopped(Exception):
    """Raised to stop a periodic job."""


def run_periodic_job(monkeypatch, job, *callbacks) -> None:
    """Run `job` periodically, invoking one callback after each run and stopping when none remain."""
    pending = list(callbacks)

    def fake_pause(seconds):
        if not pending:
            raise JobStopped
        pending.pop(0)()

    monkeypatch.setattr(inbox, "_pause", fake_pause)
    with pytest.raises(JobStopped):
        job(every=timedelta(minutes=1))


def pytest_generate_tests(metafunc):
    if "job" in metafunc.fixturenames:
        all_cases = product(INCREMENTAL_TABLES, LAYOUTS)
        round_robin_cases = zip(INCREMENTAL_TABLES, cycle(LAYOUTS))
        cases = (
            all_cases
            if metafunc.config.getoption("every_layout")
            else round_robin_cases
        )
        metafunc.parametrize(("job", "grow"), list(cases))


def test_late_rows_and_tied_timestamps_are_processed_exactly_once(
    spark, awkward_dir, tmp_path, job, grow
):
    rows_by_table = make_edge_case_tables()
    for name in rows_by_table.keys() - INCREMENTAL_TABLES[job]:
        rewrite_lone_file(spark, tmp_path, name, [], rows_by_table[name])
    batches = {
        name: split_rows_randomly(name, rows_by_table[name])
        for name in INCREMENTAL_TABLES[job]
    }
    for name, (old, _) in batches.items():
        grow(spark, tmp_path, name, [], old)
    job(spark, str(tmp_path), output_dir=str(tmp_path / "out"))
    for name, (old, new) in batches.items():
        grow(spark, tmp_path, name, old, new)

    result = job(spark, str(tmp_path), output_dir=str(tmp_path / "out"))
    if job is changes.capture_changes_stream:
        sql = f"SELECT envelope_id, topic FROM ({changes_sql.CAPTURED_ROWS})"
        assert_matches_sql(result.select("envelope_id", "topic"), sql, awkward_dir)
    else:
        assert_matches_sql(result, EXPECTED[job], awkward_dir)


@pytest.mark.parametrize("grow", LAYOUTS)
def test_uncommitted_batch_is_replayed_unchanged(spark, tmp_path, warehouse, grow):
    def read_batches(cutoff: str):
        return warehouse.inbox(
            "in", str(tmp_path), "emg_signals", cut=parse_utc(cutoff)
        ).deliveries()

    old = [signal(1), signal(2)]
    grow(spark, tmp_path, "emg_signals", [], old)
    next(read_batches("2024-01-01"))
    grow(spark, tmp_path, "emg_signals", old, [signal(2), signal(3)])
    batches = [
        (batch.cut.day, collect_sorted_rows(batch.rows(), "user_id"))
        for batch in read_batches("2024-01-02")
    ]
    assert batches == [(1, [(1,), (2,)]), (2, [(2,), (3,)])]
    assert not list(read_batches("2024-01-03"))


def test_large_backlog_in_partitioned_table_is_fully_processed(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(inbox, "_PATHS_PER_DELIVERY", 2)
    for user_ids in ([1, 2, 3], [4]):
        signals = create_input_df(spark, "emg_signals", map(signal, user_ids))
        signals.write.parquet(
            str(tmp_path / "emg_signals.parquet"), "append", "user_id"
        )
        deduplicated = loads.dedupe_signals_stream(
            spark, str(tmp_path), output_dir=warehouse.root
        )
    assert collect_sorted_rows(deduplicated, "user_id") == [(1,), (2,), (3,), (4,)]


@pytest.mark.parametrize("grow", LAYOUTS)
def test_resume_fails_when_processed_data_has_changed(spark, tmp_path, warehouse, grow):
    def resume():
        return list(warehouse.inbox("in", str(tmp_path), "emg_signals").deliveries())

    grow(spark, tmp_path, "emg_signals", [], [signal(1)])
    resume()
    if grow is feed_and_compact:
        feed_table = Warehouse(spark, str(tmp_path)).table(tables.FEED_SIGNALS)
        feed_table.replace(feed_table.read())
    else:
        grow(spark, tmp_path, "emg_signals", [], [signal(2), signal(3)])
    with pytest.raises(RuntimeError, match="changed or gone"):
        resume()


def test_running_summary_job_picks_up_new_feed_commit(
    spark, tmp_path, landing, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    counts = []
    rewrite_lone_file(spark, tmp_path, "customer_versions", [], [version(1, 1)])

    def upload():
        (landing / f"{len(counts)}.csv").write_text("1,,,,,,\n")
        feeds.load_uploads(spark, str(tmp_path), str(landing))
        Warehouse(spark, str(tmp_path)).table(tables.FEED_SIGNALS).compact()

    def record_counts():
        counts.extend(
            collect_sorted_rows(
                warehouse.table(tables.USER_USAGE).read(), "signal_count"
            )
        )

    def run_summary(every):
        marts.maintain_user_summary(
            spark, str(tmp_path), output_dir=warehouse.root, every=every
        )

    upload()
    run_periodic_job(monkeypatch, run_summary, record_counts, upload, record_counts)
    assert counts == [(1,), (2,)]


def test_periodic_job_consumes_both_feeds_and_quarantines_malformed_input(
    spark, tmp_path, warehouse, monkeypatch
):
    # The truncated CSV line and JSON message are synthetic test data.
    lines = [("a.csv", 1, "1,,,,,,"), ("b.csv", 1, "1,,,,,,"), ("b.csv", 2, "cut")]
    message = (
        1,
        parse_utc("2024-01-30"),
        '{"id": 1, "seq": 1, "name": "Ann"}\n{"id": 1',
    )
    data_dir = write_tables(tmp_path, emg_signals=[signal()])

    def write_feeds():
        rewrite_lone_file(spark, tmp_path, "signal_csv_lines", [], lines)
        rewrite_lone_file(spark, tmp_path, "customer_messages", [], [message])

    def run_job(every=None):
        return live.feeds_to_summary_stream(
            spark, data_dir, output_dir=warehouse.root, every=every
        )

    run_periodic_job(monkeypatch, run_job, write_feeds)
    assert collect_sorted_rows(
        warehouse.table(tables.LIVE_USAGE).read(), "signal_count"
    ) == [(2,)]
    assert collect_sorted_rows(
        warehouse.table(tables.REJECTED_SIGNAL_FILES).read(), "file_name"
    ) == [("b.csv",)]
    assert collect_sorted_rows(
        warehouse.table(tables.UNCONSUMED_LINES).read(), "raw_text"
    ) == [('{"id": 1',)]
    assert collect_sorted_rows(run_job(), "name", "total_signals") == [("Ann", 2)]
