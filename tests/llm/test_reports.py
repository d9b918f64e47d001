"""Test behaviour shared by all reports: the CLI and scalable query plans."""

import re
import runpy
import sys

import pytest

from myolake import cli
from myolake.llm import reports
from tests.llm.corpora import make_documents, generate_prose, write_documents
from tests.support import plan_tree, collect_sorted_rows


@pytest.fixture
def small_dir(tmp_path):
    return write_documents(
        tmp_path, make_documents([generate_prose(0, 40), "MIT License"])
    )


def test_report_runs_from_cli(spark, small_dir, monkeypatch):
    args = [
        "byte_pair_round_trip",
        "--data-dir",
        small_dir,
        "--save",
        f"{small_dir}/out",
    ]
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    monkeypatch.setattr(sys, "argv", ["myolake.llm", *args])
    runpy.run_module("myolake.llm", run_name="__main__")
    assert (1, 2) in collect_sorted_rows(
        spark.read.parquet(f"{small_dir}/out"), "doc_id", "n_tokens"
    )


@pytest.mark.parametrize(
    "name", ["quality_outliers", "licence_scan", "personal_data_scan", "secret_scan"]
)
def test_sql_operators_avoid_python_udfs_and_cross_joins(
    spark, small_dir, plans_run, name
):
    final_plan = plan_tree(getattr(reports, name)(spark, small_dir))
    forbidden_operators = "Python|Pandas|Arrow|CartesianProduct|BroadcastNestedLoopJoin"
    assert not re.findall(forbidden_operators, "\n".join([*plans_run, final_plan]))
