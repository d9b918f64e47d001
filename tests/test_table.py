"""Table writes are atomic and idempotent."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from myolake.schemas import DATE, LONG, TEXT, TIME, schema
from myolake.session import changed_setting
from myolake.sources import table as table_module
from myolake.sources.filesystem import Folder
from myolake.sources.ledger import FileLedger
from myolake.sources.table import Progress, TableSpec
from tests.support import physical_plan, collect_sorted_rows

UNKEYED_SPEC = TableSpec("plain", schema(name=TEXT, amount=LONG), ("name",))
KEYED_SPEC = replace(UNKEYED_SPEC, name="keyed", key=("name",))


def create_amounts_df(spark, *rows):
    names, amounts = zip(*rows)
    return spark.createDataFrame(
        pa.table({"name": pa.array(names, pa.string()), "amount": amounts})
    )


def test_missing_table_raises_and_new_table_is_empty(warehouse):
    table = warehouse.table(UNKEYED_SPEC)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create()
    assert table.read().schema == UNKEYED_SPEC.schema
    assert table.read().isEmpty()


def test_reader_keeps_its_snapshot_when_table_is_replaced(spark, warehouse):
    table = warehouse.table(UNKEYED_SPEC)
    table.replace(create_amounts_df(spark, ("a", 1)))
    snapshot_df, [old_folder] = table.read(), table.folders()
    table.replace(snapshot_df.withColumn("amount", col("amount") + 1))
    assert collect_sorted_rows(snapshot_df) == [("a", 1)]
    assert collect_sorted_rows(table.read()) == [("a", 2)]
    expected_superseded = [old_folder, "_commits/0000000001.json"]
    assert table.superseded_paths() == [
        f"{table.path}/{name}" for name in expected_superseded
    ]


def test_reader_finds_latest_commit_after_older_commits_expire(spark, warehouse):
    reader = warehouse.table(UNKEYED_SPEC)
    writer = warehouse.table(UNKEYED_SPEC)
    reader.create()
    for amount in (1, 2):
        writer.replace(create_amounts_df(spark, ("a", amount)))
    for path in writer.superseded_paths():
        if path.endswith(".json"):
            Path(path).unlink()
    assert collect_sorted_rows(reader.read()) == [("a", 2)]
    writer.replace(create_amounts_df(spark, ("a", 3)))
    assert collect_sorted_rows(reader.read()) == [("a", 3)]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, warehouse):
    table = warehouse.table(replace(UNKEYED_SPEC, order_by=()))
    table.append(create_amounts_df(spark, ("a", 1)))
    batch_df = create_amounts_df(spark, ("b", 2), ("c", 3)).repartition(2)
    with pytest.raises(Exception, match="disk full"):
        table.append(
            batch_df.filter("assert_true(amount < 3, 'disk full') IS NULL"),
            Progress("w", 1),
        )
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.append(batch_df, Progress("w", 1))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2), ("c", 3)]


def test_append_is_idempotent_per_writer_and_position(spark, warehouse):
    table = warehouse.table(UNKEYED_SPEC)
    for writer, position in [("w", 0), ("w", 0), ("w", 1), ("w", 0), ("other", 0)]:
        table.append(
            create_amounts_df(spark, (writer, position)), Progress(writer, position)
        )
    table.compact()
    table.append(create_amounts_df(spark, ("again", 1)), Progress("w", 1))
    assert collect_sorted_rows(table.read()) == [("other", 0), ("w", 0), ("w", 1)]
    assert len(table.folders()) == 1


@pytest.mark.parametrize(("large", "buckets"), [(False, 8), (True, 8), (True, 0)])
def test_upsert_replaces_all_rows_for_matching_keys_including_null(
    spark, warehouse, monkeypatch, large, buckets
):
    if large:
        monkeypatch.setattr(table_module, "SIFT_ABOVE_BYTES", 0)
    table = warehouse.table(replace(KEYED_SPEC, buckets=buckets))
    table.upsert(create_amounts_df(spark, ("a", 1), ("a", 2), ("b", 3), (None, 4)))
    table.upsert(create_amounts_df(spark, ("a", 5), (None, 6), ("c", 7)))
    table.upsert(create_amounts_df(spark, ("c", 8), ("c", 9)))
    assert collect_sorted_rows(table.read()) == [
        (None, 6),
        ("a", 5),
        ("b", 3),
        ("c", 8),
        ("c", 9),
    ]
    lookup_keys_df = create_amounts_df(spark, (None, 0), ("a", 0), ("z", 0))
    assert collect_sorted_rows(table.lookup(lookup_keys_df)) == [(None, 6), ("a", 5)]


def test_merge_fails_on_concurrent_write_without_losing_updates(spark, warehouse):
    table = warehouse.table(KEYED_SPEC)

    def combine_with_concurrent_write(existing_df, updates_df):
        warehouse.table(KEYED_SPEC).upsert(create_amounts_df(spark, ("a", 2)))
        return updates_df

    with pytest.raises(FileExistsError):
        table.merge(create_amounts_df(spark, ("a", 1)), combine_with_concurrent_write)
    assert collect_sorted_rows(table.read()) == [("a", 2)]


def test_small_upserts_are_compacted_without_rewriting_base_folder(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_FOLDERS", 3)
    table = warehouse.table(replace(KEYED_SPEC, buckets=1))
    table.upsert(spark.range(20_000).selectExpr("string(id) AS name", "0L AS amount"))
    [base_folder] = table.folders()
    for amount in (1, 2, 3):
        table.upsert(create_amounts_df(spark, ("0", amount), (str(amount), amount)))
    assert len(table.folders()) == 2 and table.folders()[0] == base_folder
    assert collect_sorted_rows(table.read().filter("amount > 0")) == [
        ("0", 3),
        ("1", 1),
        ("2", 2),
        ("3", 3),
    ]
    assert table.read().count() == 20_000


def test_compaction_skips_large_older_folders(spark, warehouse):
    table = warehouse.table(UNKEYED_SPEC)
    for num_rows in (200_000, 20_000, 10, 10):
        table.append(
            spark.range(num_rows).selectExpr("string(id) AS name", "1L AS amount")
        )
    initial_folders = table.folders()
    table.compact()
    assert len(table.folders()) == 3 and table.folders()[:2] == initial_folders[:2]
    assert table.read().count() == 220_020


def test_single_key_batch_reads_and_compacts_one_bucket(spark, warehouse, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_FOLDERS", 2)
    table = warehouse.table(KEYED_SPEC)
    scanned_folders = set()
    table.upsert(spark.range(2000).selectExpr("string(id) AS name", "0L AS amount"))
    initial_folders = table.folders()

    def overwrite(existing_df, updates_df):
        assert "EqualTo(slot," in physical_plan(existing_df)
        scanned_folders.update(
            Path(file).parent.name for file in existing_df.inputFiles()
        )
        return updates_df

    for amount in (1, 2):
        table.merge(create_amounts_df(spark, ("7", amount)), overwrite)
    [superseded_folder] = set(initial_folders) - set(table.folders())
    assert (
        scanned_folders == {Path(superseded_folder).name}
        and len(table.folders()) == len(initial_folders) == KEYED_SPEC.buckets
    )
    assert f"{table.path}/{superseded_folder}" in table.superseded_paths()
    assert collect_sorted_rows(table.read().agg(count("*"), F.sum("amount"))) == [
        (2000, 2)
    ]


def test_keep_greatest_writes_only_rows_greater_than_existing(spark, warehouse):
    table = warehouse.table(KEYED_SPEC)
    batches = [
        [("a", 1), ("b", 5), (None, 1)],
        [("a", 3), ("a", 2), ("b", 4), (None, 1)],
    ]
    for batch_id, rows in enumerate(batches):
        table.keep_greatest(
            create_amounts_df(spark, *rows), ["amount"], Progress("w", batch_id)
        )
    assert collect_sorted_rows(table.read()) == [(None, 1), ("a", 3), ("b", 5)]
    assert collect_sorted_rows(table.read_after(1)[0]) == [("a", 3)]


def test_bucket_count_cannot_change(spark, warehouse):
    warehouse.table(KEYED_SPEC).create()
    with pytest.raises(ValueError, match="number of buckets"):
        warehouse.table(replace(KEYED_SPEC, buckets=3)).read()


@pytest.mark.parametrize("date_column", ["day", None])
def test_appends_trigger_auto_compaction(spark, warehouse, monkeypatch, date_column):
    monkeypatch.setattr(table_module, "MAX_FOLDERS", 2)
    table = warehouse.table(
        TableSpec("days", schema(day=DATE, n=LONG), date_column=date_column)
    )
    for day_of_month in (3, 1, 1, 1):
        table.append(
            spark.sql(f"SELECT make_date(2024, 1, {day_of_month}) AS day, 0 AS n")
        )
    assert len(table.folders()) == 2
    assert [day.day for day, _ in collect_sorted_rows(table.read())] == [1, 1, 1, 3]


def test_timestamps_are_written_with_statistics_for_data_skipping(spark, warehouse):
    table = warehouse.table(TableSpec("times", schema(time=TIME)))
    with changed_setting(spark, "spark.sql.parquet.outputTimestampType", "INT96"):
        table.append(spark.sql("SELECT now() AS time"))
        assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"
    [file] = table.read().inputFiles()
    assert (
        pq.read_metadata(file.removeprefix("file://"))
        .row_group(0)
        .column(0)
        .is_stats_set
    )


def test_ledger_tracks_loaded_files_without_rereading_earlier_loads(spark, warehouse):
    def create_files_df(*names):
        return spark.createDataFrame(pa.table({"file_name": names}))

    table = warehouse.table(TableSpec("loaded", schema(file_name=TEXT)))
    table.append(create_files_df("a", "a"))
    assert collect_sorted_rows(
        FileLedger(table).new_files(create_files_df("a", "b"))
    ) == [("b",)]
    table.replace(create_files_df("b"))
    assert collect_sorted_rows(
        FileLedger(table).new_files(create_files_df("a", "b", "c"))
    ) == [("c",)]


def test_read_by_date_supports_null_dates(spark, warehouse):
    def create_dates_df(*dates):
        return spark.createDataFrame(pa.table({"day": pa.array(dates, pa.date32())}))

    table = warehouse.table(
        TableSpec("days", schema(day=DATE, n=LONG), date_column="day")
    )
    min_date = date(1, 1, 1)
    recent_date = date(2024, 1, 2)
    table.append(create_dates_df(min_date, recent_date, None).withColumn("n", lit(0)))
    assert collect_sorted_rows(table.read_near(create_dates_df(min_date)), "day") == [
        (min_date,)
    ]
    assert collect_sorted_rows(
        table.read_near(create_dates_df(None, recent_date)), "day"
    ) == [(None,), (recent_date,)]
    assert collect_sorted_rows(table.read_near(create_dates_df())) == []


def test_commit_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "первый")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.read_text("1.json") == "первый"
