"""Test the CLI and Spark session helpers."""

from types import SimpleNamespace

import pytest

from myolake import cli
from myolake.session import get_broadcast_threshold, get_checkpoint_dir
from tests.expected import EXPECTED
from tests.support import day, collect_sorted_rows, write_tables


def test_help_lists_every_job_with_description(capsys):
    jobs = cli.find_jobs()
    assert set(EXPECTED) < set(jobs.values())
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text and job.__doc__ for name, job in jobs.items())


def test_passes_options_to_job_and_saves_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    data_dir = write_tables(tmp_path, daily_reports=[day(3)])
    output_dir = str(tmp_path / "result")
    options = [
        "--user-id",
        "3",
        "--as-of",
        "2024-03-01T12:00+02:00",
        "--save",
        output_dir,
    ]
    cli.main(["single_user_report", "--data-dir", data_dir, *options])
    report = collect_sorted_rows(
        spark.read.parquet(output_dir), "user_id", "has_data", "report_generated_at"
    )
    assert report == [(3, True, "2024-03-01T10:00:00")]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("setting", "size"), [("1048576b", 2**20), ("1GB", 2**30), ("-1", -1)]
)
def test_reads_broadcast_threshold_from_session_config(setting, size):
    session = SimpleNamespace(conf={"spark.sql.autoBroadcastJoinThreshold": setting})
    assert get_broadcast_threshold(session) == size
