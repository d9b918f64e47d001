"""Shared test fixtures for the Spark session and input table directories."""

import uuid

import pytest
from pyspark.sql import DataFrameWriter

from myolake.session import build_session
from myolake.sources.warehouse import Warehouse
from tests.awkward_tables import make_edge_case_tables
from tests.support import SESSION_SETTINGS, plan_tree, sample_dir, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward,sf0.001",
        help="comma-separated sample folders on which jobs are compared with their SQL",
    )
    parser.addoption(
        "--every-layout",
        action="store_true",
        help="resume each job on every layout of its input, instead of on one of them in turn",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("tables").split(",")
        metafunc.parametrize("data_dir", dataset_names, indirect=True)


@pytest.fixture(scope="session")
def spark():
    session = build_session("myolake tests", SESSION_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins so that joins are planned as if both sides were large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def data_dir(request, awkward_dir):
    if request.param != "awkward":
        return sample_dir(request.param)
    request.getfixturevalue("without_broadcasts")
    return awkward_dir


@pytest.fixture
def plans_run(spark, monkeypatch):
    """Capture the query plans of writes and checkpoints, where most jobs do their work."""
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(method, get_df):
        def wrapper(self, *args, **kwargs):
            plans.append(plan_tree(get_df(self)))
            return method(self, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        df_class, "checkpoint", with_plan_capture(df_class.checkpoint, lambda df: df)
    )
    for name in ("parquet", "json", "csv"):
        method = with_plan_capture(
            getattr(DataFrameWriter, name), lambda writer: writer._df
        )
        monkeypatch.setattr(DataFrameWriter, name, method)
    return plans


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def database_url(spark):
    """Return the JDBC URL of an in-memory Derby database in Spark's JVM."""
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.System.setProperty("derby.stream.error.method", null_stream_method)
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
