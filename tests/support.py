"""Test helpers for building small input tables and comparing results."""

import contextlib
import io
import math
import os
from collections.abc import Iterable
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from myolake.schemas import INPUT_TABLES

SESSION_SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # A half-hour offset and daylight saving time expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/St_Johns",
}


def sample_dir(name: str) -> str:
    """Return the directory of a sample dataset, such as `sf0.001`."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def parse_utc(text: str | None) -> datetime | None:
    """Parse an ISO 8601 string as a UTC datetime, passing None through."""
    return text and datetime.fromisoformat(text).replace(tzinfo=UTC)


def signal(
    user_id=1, time="2024-01-15 10:00", amplitude="1.00", loaded="2024-01-20", **values
):
    """Build an `emg_signals` row."""
    return {
        "user_id": user_id,
        "prosthesis_type": "hand",
        "muscle_group": "Biceps",
        "signal_frequency": 100,
        "signal_duration": 10,
        "signal_amplitude": amplitude and Decimal(amplitude),
        "signal_time": time if isinstance(time, datetime) else parse_utc(time),
        "loaded_at": loaded if isinstance(loaded, datetime) else parse_utc(loaded),
    } | values


def make_customer(number, age="30", **values):
    """Build a `crm_customers` row."""
    return {
        "id": number,
        "name": f"Customer {number}",
        "email": f"user{number}@example.com",
        "age": age and Decimal(age),
        "country": "DE",
    } | values


def version(number, seq, arrival_time="2024-01-01", deleted=0, **values):
    """Build a `customer_versions` row."""
    cdc_metadata = {
        "is_deleted": deleted,
        "updated_at": parse_utc(arrival_time),
        "seq": seq,
    }
    return make_customer(number, **values) | cdc_metadata


def day(user_id, iso_date="2024-01-15", created=None, **values):
    """Build a `daily_reports` row."""
    return {
        "user_id": user_id,
        "report_date": date.fromisoformat(iso_date),
        "total_signals": 12,
        "avg_duration": 2850.5,
        "muscle_groups": "Biceps,Triceps",
        "session_count": 8,
        "avg_accuracy": 0.89,
        "created_at": parse_utc(created or f"{iso_date} 23:50"),
    } | values


def create_arrow_table(name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build input table `name` in Arrow. Tuples map by position; missing columns are null."""
    schema = INPUT_TABLES[name]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_input_df(
    spark: SparkSession, name: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from `rows` with the schema of input table `name`."""
    return spark.createDataFrame(create_arrow_table(name, rows), INPUT_TABLES[name])


def write_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, selecting only `columns` if given."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def collect_by_key(df: DataFrame, key: str = "user_id") -> dict:
    """Collect rows into a dictionary indexed by the `key` column, which must be unique."""
    rows = collect_records(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def physical_plan(df: DataFrame) -> str:
    """Return the formatted `explain` output for `df`."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def plan_tree(df: DataFrame) -> str:
    """Return the physical plan of `df` as a tree string, with each operator above its inputs."""
    return df._jdf.queryExecution().sparkPlan().toString()


def run_sql(sql: str, data_dir: str, **dataframes: DataFrame) -> pa.Table:
    """Run DuckDB SQL over the input tables in `data_dir` and any named `dataframes`."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, df in dataframes.items():
            conn.register(name, df.toArrow())
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the column names, types and rows `sql` returns, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    is_float = [pa.types.is_floating(dtype) for dtype in table.schema.types]

    def sort_key(row: tuple) -> list:
        """Sort by non-float columns first so that rounding errors do not change the order."""
        cells = sorted(zip(is_float, row), key=lambda cell: cell[0])
        return [(value is not None, value) for _, value in cells]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
