"""Tests for loads, CSV handoffs and extracts. All customers and malformed lines are synthetic."""

import random
import re
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from myolake import tables
from myolake.batch.loading import (
    append_daily_rows,
    load_customer_files,
    load_signal_files,
)
from myolake.plans import DEFAULT_AS_OF, audits, loads, marts, marts_sql
from myolake.schemas import CUSTOMER, DECIMAL, schema
from myolake.session import changed_setting
from myolake.sources import csv_files
from myolake.sources.catalog import list_tables
from myolake.sources.inputs import read_table
from myolake.sources.table import Progress, TableSpec
from myolake.sources.topics import to_envelopes
from tests.support import (
    assert_matches_sql,
    parse_utc,
    collect_by_key,
    make_customer,
    day,
    create_input_df,
    collect_sorted_rows,
    sample_dir,
    write_tables,
)

VALID_LINE = "1,hand,Biceps,100,10,1.25,2024-01-15 10:00:00\n"
HEADER = "id,name,email,age,gender,country,address,phone\n"


def read_landed_records(spark, landing):
    records_df = csv_files.read_customer_records(spark, str(landing))
    return csv_files.relativize_file_names(records_df, str(landing))


def test_rejected_signal_file_loads_after_correction(spark, warehouse, landing):
    signals_table = warehouse.table(tables.LOADED_SIGNALS)
    rejected_table = warehouse.table(tables.REJECTED_SIGNAL_FILES)

    def load():
        lines_df = csv_files.read_signal_lines(spark, str(landing))
        load_signal_files(
            csv_files.relativize_file_names(lines_df, str(landing)),
            signals_table,
            rejected_table,
        )
        return collect_sorted_rows(
            signals_table.read().groupBy("file_name").count()
        ), collect_sorted_rows(rejected_table.read())

    (landing / "a.csv").write_text(VALID_LINE * 2)
    (landing / "b.csv").write_text(VALID_LINE + "\n" + VALID_LINE.replace("100", "x"))
    assert load() == ([("a.csv", 2)], [("b.csv", 2, "bad_number,bad_shape")])
    (landing / "b.csv").write_text(VALID_LINE)
    assert load() == ([("a.csv", 2), ("b.csv", 1)], [])


def test_customer_load_preserves_quoted_text_and_rejects_existing_ids(
    spark, warehouse, landing
):
    customers_table = warehouse.table(tables.LOADED_CUSTOMERS)
    rejected_table = warehouse.table(tables.REJECTED_CUSTOMER_FILES)

    def load():
        records_df = read_landed_records(spark, landing)
        load_customer_files(records_df, customers_table, rejected_table)

    (landing / "a.csv").write_bytes(
        f'{HEADER}1,"",,,,,"x,\r\n""y""",\r\n2,NA,,,,,,'.encode()
    )
    load()
    (landing / "b.csv").write_text(f"{HEADER}3,,,,,,,\n02,,,,,,,\n")
    (landing / "c.csv").write_text(f'{HEADER}4,a"b,,,,,,\n5,,,,,,,\n\n')
    load()
    loaded_rows = collect_sorted_rows(
        customers_table.read(), "id", "name", "email", "address"
    )
    assert loaded_rows == [(1, "", None, 'x,\r\n"y"'), (2, "NA", None, None)]
    assert collect_sorted_rows(rejected_table.read()) == [
        ("b.csv", 1, "id_repeated"),
        ("c.csv", 2, "shape"),
    ]


def test_multiline_records_are_preserved_across_file_splits(spark, landing):
    addresses = ["plain", '"two\nlines"', '"a ""b""\r\n\n7,c,,,,,,\n"', '""']
    addresses.append('"' + "long\n" * 40 + '"')
    records = [
        HEADER.strip(),
        *(f"{n},Пётр,,,,,{addresses[n % 5]}," for n in range(25)),
    ]
    (landing / "a.csv").write_bytes("\r\n".join(records).encode())
    (landing / "b.csv").write_bytes("\n".join([*records, ""]).encode())
    with changed_setting(spark, "spark.sql.files.maxPartitionBytes", "97"):
        actual = collect_sorted_rows(read_landed_records(spark, landing))
    assert actual == [
        (name, *row) for name in ("a.csv", "b.csv") for row in enumerate(records, 1)
    ]


@pytest.mark.parametrize("last", ["3,,,,,,,", '3,clo"sed,,,,,,', '3,"other",,,,,,'])
def test_unclosed_quote_does_not_consume_remaining_records(spark, landing, last):
    lines = ['id,"name', *["2,,,,,,,"] * 1000, last]
    (landing / "a.csv").write_text("\n".join(lines))
    records_df = read_landed_records(spark, landing)
    assert collect_sorted_rows(records_df, "record_no", "raw_record") == list(
        enumerate(lines, 1)
    )


def test_randomly_quoted_records_match_sequential_parser(spark, landing):
    content = (
        "".join(random.Random(1).choices(['"', ",", "\n", "a", '""', ',"'], k=3000))
        + "\n"
    )
    field_pattern = (
        r'(?:"(?:[^"]|"")*+"(?=[,\n])|"(?:[^"\n]|"")*+(?:"[^,\n]*+)?|[^,\n]*+)'
    )
    expected = re.findall(
        rf"((?>{field_pattern})(?:,(?>{field_pattern}))*+)\n", content
    )
    (landing / "a.csv").write_text(content)
    with changed_setting(spark, "spark.sql.files.maxPartitionBytes", "300"):
        actual = collect_sorted_rows(
            read_landed_records(spark, landing), "record_no", "raw_record"
        )
    assert actual == list(enumerate(expected, 1))


def test_violations_report_correct_record_numbers(spark, tmp_path, landing):
    address = '"' + "line\n" * 600 + '"'
    records = [f"1,,,,,,{address},", "2,,,,,,,", '3,O"Neil,,,,,,', "4,,,adult,,,,"]
    records += ['5,"never closed,,,,,,', '6,"two\nlines",,old,,,"a\nb",', "7,,,,,,,"]
    (landing / "a.csv").write_text(HEADER + "\n".join(records))
    violations_df = loads.customer_csv_violations(
        spark, str(tmp_path), folder=str(landing)
    )
    expected = {
        2: "address_length",
        4: "shape",
        5: "age_format",
        6: "shape",
        7: "age_format",
    }
    assert collect_sorted_rows(violations_df) == [
        ("a.csv", *violation) for violation in expected.items()
    ]


def test_resumed_run_does_not_reload_files(spark, awkward_dir, warehouse):
    loads.load_telemetry_csv(spark, awkward_dir, output_dir=warehouse.root)
    assert not warehouse.table(tables.LANDED_MART).exists()
    mart_df = marts.files_to_mart(spark, awkward_dir, output_dir=warehouse.root)
    assert_matches_sql(mart_df, marts_sql.MART_WITH_LANDED_FILES, awkward_dir)


def test_delivery_append_sets_created_at_and_preserves_existing_files(spark, warehouse):
    daily_table = warehouse.table(tables.DELIVERED_DAILY_REPORTS)
    append_daily_rows(
        create_input_df(spark, "daily_reports", [day(1)]), daily_table, DEFAULT_AS_OF
    )
    existing_files = set(daily_table.read().inputFiles())
    delivery_df = create_input_df(spark, "daily_reports", [day(1), day(1)]).drop(
        "created_at"
    )
    for _ in range(2):
        append_daily_rows(
            delivery_df, daily_table, DEFAULT_AS_OF, Progress("deliveries", 1)
        )
    timestamps = [
        created_at
        for (created_at,) in collect_sorted_rows(daily_table.read(), "created_at")
    ]
    assert timestamps == [parse_utc("2024-01-15 23:50"), DEFAULT_AS_OF, DEFAULT_AS_OF]
    assert existing_files < set(daily_table.read().inputFiles())


def test_clustered_files_are_sorted_disjoint_and_balanced(spark):
    def check_sorted_and_get_stats(file):
        key_columns = ["user_id", "prosthesis_type", "signal_time"]
        table = pq.read_table(file.removeprefix("file://"), columns=key_columns)
        sort_order = [(column, "ascending") for column in key_columns]
        assert table == table.sort_by(sort_order, null_placement="at_start")
        boundary_rows = table.take([0, len(table) - 1]).to_pylist()
        min_key, max_key = (
            [(value is not None, value) for value in row.values()]
            for row in boundary_rows
        )
        return min_key, max_key, len(table)

    clustered_df = loads.cluster_signals_by_user(spark, sample_dir("sf0.1"))
    file_stats = sorted(map(check_sorted_and_get_stats, clustered_df.inputFiles()))
    row_counts = [row_count for _, _, row_count in file_stats]
    assert len(file_stats) > 2
    assert all(previous[1] <= current[0] for previous, current in pairwise(file_stats))
    assert max(row_counts) < 2 * min(row_counts)


def test_handoff_round_trips_control_and_special_characters(spark, tmp_path):
    names = [
        "\x00",
        "\ufeffa",
        '""',
        '"""',
        "\\N",
        "\n",
        "\r\n",
        ",",
        " ",
        "\u2028",
        "x" * 100_000,
    ]
    customers_df = create_input_df(
        spark,
        "crm_customers",
        [make_customer(n, name=name) for n, name in enumerate(names)],
    )
    csv_files.write_handoff(customers_df, str(tmp_path / "out"))
    assert collect_sorted_rows(
        csv_files.read_handoff(spark, str(tmp_path / "out"), CUSTOMER)
    ) == collect_sorted_rows(customers_df)


def test_missing_or_incomplete_handoff_raises(spark, landing):
    (landing / "part-0.csv").write_text(HEADER)
    for folder in (landing, landing / "absent"):
        with pytest.raises(FileNotFoundError):
            csv_files.read_handoff(spark, str(folder), CUSTOMER)


def test_envelope_ids_are_unique_and_preserve_order_within_partitions(spark):
    records = {
        "partition": pa.array([1, 0, 0], pa.int32()),
        "offset": [0, 0, 1],
        "timestamp": [parse_utc("2024-01-30")] * 3,
        "value": [b"other", "первый".encode(), None],
    }
    envelopes = collect_by_key(
        to_envelopes(spark.createDataFrame(pa.table(records))), "envelope_id"
    )
    assert [
        envelopes[envelope_id]["envelope"] for envelope_id in sorted(envelopes)
    ] == ["первый", "other", None]


def test_row_count_failure_does_not_affect_other_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path, daily_reports=[day(1), day(1)])
    Path(data_dir, "customer_versions.parquet").write_text("deliberately not Parquet")
    counts_df = audits.table_row_counts(spark, data_dir)
    assert collect_sorted_rows(
        counts_df.selectExpr("table_name", "ok", "row_count", "error_text != ''")
    ) == [
        ("customer_versions", False, None, True),
        ("daily_reports", True, 2, None),
        ("retired_reports", False, None, True),
    ]
    assert "daily_reports" in list_tables(spark, data_dir)


def test_catalog_lists_committed_tables_in_any_layout(spark, warehouse):
    def collect_catalog():
        catalog_df = audits.warehouse_catalog(spark, warehouse.root)
        return collect_sorted_rows(
            catalog_df,
            "table_name",
            "column_no",
            "column_name",
            *catalog_df.columns[3:],
        )

    assert collect_catalog() == []
    df = spark.sql("SELECT DATE '2024-01-15' AS day, 1L AS Id, string(NULL) AS note")
    keyed_table = warehouse.table(
        TableSpec("Days", df.schema, key=("day", "Id"), date_column="day")
    )
    for _ in range(2):
        keyed_table.upsert(df)
    warehouse.table(TableSpec("empty", schema(amount=DECIMAL))).create()
    df.write.parquet(warehouse.path("unfinished/commit=0000000001-0"))
    Path(warehouse.path("begun.parquet/_temporary")).mkdir(parents=True)
    expected = [
        ("Days", 1, "day", "DATE", 1, 0),
        ("Days", 2, "Id", "BIGINT", 1, 0),
        ("Days", 3, "note", "STRING", 1, 1),
        ("empty", 1, "amount", "DECIMAL(5,2)", 0, 0),
    ]
    assert collect_catalog() == expected
    spark.range(3).toDF("a.b").write.parquet(warehouse.path("later.parquet"))
    assert collect_catalog() == [*expected, ("later", 1, "a.b", "BIGINT", 3, 0)]
