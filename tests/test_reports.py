"""Tests for reports and the report bucket. Customers and corrupt report bodies are synthetic."""

import json
import os
import re
from pathlib import Path

import pytest

from myolake import tables
from myolake.batch.publishing import publish, refresh_reports, serve_reports
from myolake.operators.reports import (
    NO_DATA_MESSAGE,
    format_for_display,
    get_latest_metrics,
    build_reports_for_users,
)
from myolake.plans import DEFAULT_AS_OF, reports
from myolake.plans.bucket import read_stored_reports
from myolake.schemas import USER_REPORT
from myolake.sources.bucket import ReportBucket, scan_bucket
from tests.support import (
    parse_utc,
    day,
    create_input_df,
    physical_plan,
    collect_records,
    collect_sorted_rows,
    version,
    write_tables,
)

DAILY_REPORTS = [
    day(1, "2024-01-18"),
    day(
        1,
        "2024-01-19",
        total_signals=16,
        avg_duration=3300,
        session_count=11,
        avg_accuracy=0.87,
    ),
    day(2, "2024-01-19", avg_duration=3400.0, session_count=7),
    day(3),
]
VERSIONS = [version(1, 1, name='Пётр "P" \\')]
FIRST_USER_REPORT = {
    "user_id": 1,
    "username": 'Пётр "P" \\',
    "email": "user1@example.com",
    "total_sessions": 11,
    "total_signals": 16,
    "total_usage_time": 36300.0,
    "average_session_time": 3300.0,
    "muscle_groups": "Biceps,Triceps",
    "average_accuracy": 0.87,
    "last_activity": "2024-01-19",
    "report_generated_at": "2024-02-01T00:00:00",
    "has_data": True,
    "message": None,
}
STORED_REPORTS = [
    ("report_2.json", parse_utc("2024-01-30"), '{"username": "as stored"}'),
    ("report_3.json", parse_utc("2024-01-01"), '{"username": "cut'),
    ("notes (1).txt", parse_utc("2024-01-01"), "stray"),
]


@pytest.fixture
def bucket(spark, warehouse):
    bucket = ReportBucket(
        warehouse.path("report bucket"), warehouse.table(tables.BUCKET_MANIFEST)
    )
    Path(bucket.folder).mkdir(parents=True)
    for key, stored_at, body in STORED_REPORTS:
        Path(bucket.folder, key).write_text(body)
        os.utime(
            Path(bucket.folder, key), (stored_at.timestamp(), stored_at.timestamp())
        )
    bucket.take_in(scan_bucket(spark, bucket.folder))
    return bucket


@pytest.fixture
def sources(spark):
    """Return the customer versions, daily reports and as-of time used to build reports."""
    versions = create_input_df(spark, "customer_versions", VERSIONS)
    return (
        versions,
        create_input_df(spark, "daily_reports", DAILY_REPORTS),
        DEFAULT_AS_OF,
    )


@pytest.fixture
def users(spark):
    """Return users 1 (no stored report), 2 (valid report), 3 (corrupt report) and 4 (no data)."""
    return spark.range(1, 5).toDF("user_id")


def files(bucket: ReportBucket) -> dict[str, tuple[str, int]]:
    """Return the content and modification time of each file in the bucket, keyed by name."""
    paths = [path for path in Path(bucket.folder).iterdir() if path.is_file()]
    return {
        path.name: (path.read_text("utf-8"), path.stat().st_mtime_ns) for path in paths
    }


def changed_files(bucket: ReportBucket, before: dict) -> list[str]:
    return sorted(name for name, _ in files(bucket).items() - before.items())


def test_single_user_report_uses_only_latest_day(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, daily_reports=DAILY_REPORTS, customer_versions=VERSIONS
    )
    report = reports.single_user_report(spark, data_dir, user_id=1)
    plan = physical_plan(report)
    assert "EqualTo(user_id,1)" in plan and "EqualTo(id,1)" in plan
    assert collect_records(report) == [FIRST_USER_REPORT]

    [unknown_user] = collect_records(
        reports.single_user_report(spark, data_dir, user_id=2**40)
    )
    assert (unknown_user["total_signals"], unknown_user["message"]) == (
        0,
        NO_DATA_MESSAGE,
    )


def test_filters_to_requested_users_before_aggregating(users, sources):
    plan = (
        build_reports_for_users(users, *sources)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    agg_subplans = re.findall(
        r"max\(struct\((?:seq|report_date).*?LocalRelation", plan, re.S
    )
    assert len(agg_subplans) == 2 and all(
        "Join Inner" in subplan for subplan in agg_subplans
    )


def test_formats_metrics_for_display(spark):
    formatted = format_for_display(
        get_latest_metrics(create_input_df(spark, "daily_reports", DAILY_REPORTS[:3]))
    )
    assert collect_sorted_rows(formatted.drop("created_text")) == [
        (1, "10h 5m 0s", "55m 0s", "87.0%", "Jan 19, 2024, 12:00 AM"),
        (2, "6h 36m 40s", "56m 40s", "89.0%", "Jan 19, 2024, 12:00 AM"),
    ]


def test_serving_stores_only_missing_or_unreadable_reports_with_data(
    users, bucket, sources
):
    before = files(bucket)
    served = serve_reports(users, bucket, *sources)
    origins = dict(collect_sorted_rows(served, "user_id", "origin"))
    assert origins == {1: "fresh", 2: "stored", 3: "fresh", 4: "fresh"}
    assert changed_files(bucket, before) == ["report_1.json", "report_3.json"]

    served_again = serve_reports(users, bucket, *sources)
    assert collect_sorted_rows(served_again.filter("origin = 'fresh'"), "user_id") == [
        (4,)
    ]
    assert collect_sorted_rows(served_again.drop("origin")) == collect_sorted_rows(
        served.drop("origin")
    )


def test_publish_is_idempotent_and_never_overwrites(users, bucket, sources):
    before = files(bucket)
    assert collect_sorted_rows(
        publish(users, bucket, *sources, "http://cdn"), "user_id", "status", "url"
    ) == [
        (1, "published", "http://cdn/report_1.json"),
        (2, "existing", "http://cdn/report_2.json"),
        (3, "existing", "http://cdn/report_3.json"),
        (4, "no_data", None),
    ]
    assert changed_files(bucket, before) == ["report_1.json"]
    assert json.loads(files(bucket)["report_1.json"][0]) == FIRST_USER_REPORT

    before = files(bucket)
    manifest_dirs = bucket.manifest.folders()
    assert publish(users, bucket, *sources).filter("status = 'published'").isEmpty()
    assert (files(bucket), bucket.manifest.folders()) == (before, manifest_dirs)


def test_failed_write_returns_no_url_and_succeeds_on_retry(users, bucket, sources):
    def publish_and_get_first_user():
        result = publish(users, bucket, *sources, "http://cdn").filter("user_id = 1")
        return collect_sorted_rows(result, "status", "url")

    before = files(bucket)
    conflicting_dir = Path(bucket.folder, "report_1.json")
    conflicting_dir.mkdir()
    assert publish_and_get_first_user() == [("failed", None)]
    assert files(bucket) == before
    conflicting_dir.rmdir()
    assert publish_and_get_first_user() == [("published", "http://cdn/report_1.json")]


def test_orphan_file_is_preserved_and_added_to_manifest(users, bucket, sources):
    Path(bucket.folder, "report_1.json").write_text("{}")
    before = files(bucket)
    assert (1, "existing") in collect_sorted_rows(
        publish(users, bucket, *sources), "user_id", "status"
    )
    assert files(bucket) == before
    assert ("report_1.json",) in collect_sorted_rows(bucket.objects(), "object_key")


@pytest.mark.parametrize("purged_at", ["2024-01-30", "2024-02-01", "2024-02-05"])
def test_refresh_replaces_stale_and_purged_reports_once(
    spark, bucket, sources, purged_at
):
    before = files(bucket)
    result = refresh_reports(
        create_input_df(spark, "report_requests", []), bucket, *sources
    )
    assert collect_sorted_rows(result, "user_id", "status") == [
        (2, "kept"),
        (3, "replaced"),
    ]
    assert changed_files(bucket, before) == ["report_3.json"]
    assert ("report_3.json", DEFAULT_AS_OF) in collect_sorted_rows(
        bucket.objects(), "object_key", "stored_at"
    )

    purge_requests = create_input_df(
        spark, "report_requests", [(1, parse_utc(purged_at), "purge", 2)]
    )
    for expected in (["report_2.json"], []):
        before = files(bucket)
        refresh_reports(purge_requests, bucket, *sources)
        assert changed_files(bucket, before) == expected


def test_manifest_matches_files_on_disk(spark, users, bucket, sources):
    assert collect_sorted_rows(bucket.objects()) == sorted(STORED_REPORTS)
    serve_reports(users, bucket, *sources)
    on_disk = scan_bucket(spark, bucket.folder)
    assert collect_sorted_rows(
        bucket.objects(), "object_key", "body"
    ) == collect_sorted_rows(on_disk, "object_key", "body")


def test_put_is_idempotent_on_task_retry(spark, bucket):
    objects = create_input_df(
        spark, "stored_reports", [("report_9.json", DEFAULT_AS_OF, "{}")]
    )
    first_result = collect_sorted_rows(bucket.put(objects, "published"))
    before = files(bucket)
    assert collect_sorted_rows(bucket.put(objects, "published")) == first_result
    assert files(bucket) == before


def test_put_prevents_path_traversal(spark, bucket):
    before = files(bucket)
    objects = create_input_df(
        spark, "stored_reports", [("../outside.json", DEFAULT_AS_OF, "{}")]
    )
    bucket.put(objects, "published")
    assert changed_files(bucket, before) == ["..%2Foutside.json"]


def test_unreadable_reports_are_listed(spark, tmp_path, warehouse):
    data_dir = write_tables(tmp_path, stored_reports=STORED_REPORTS)
    parsed = read_stored_reports(spark, data_dir, output_dir=warehouse.root)
    unreadable = warehouse.table(tables.UNREADABLE_REPORTS).read()
    assert collect_sorted_rows(parsed, "object_key") == [("report_2.json",)]
    assert collect_sorted_rows(unreadable, "object_key") == [("report_3.json",)]


@pytest.mark.parametrize(
    "job", [reports.export_reports_json, reports.signals_to_reports]
)
def test_export_manifest_references_one_complete_document_per_user(
    spark, awkward_dir, warehouse, job
):
    for _ in range(2):
        result = job(spark, awkward_dir, output_dir=warehouse.root)
    manifest = collect_sorted_rows(warehouse.table(tables.EXPORT_MANIFEST).read())
    assert [(user_id,) for user_id, _, _ in manifest] == collect_sorted_rows(
        result.filter("has_data"), "user_id"
    )
    for user_id, path, generated_at in manifest:
        lines = Path(path.removeprefix("file:")).read_bytes().splitlines()
        [document] = [
            record for record in map(json.loads, lines) if record["user_id"] == user_id
        ]
        assert list(document) == USER_REPORT.names
        assert generated_at == DEFAULT_AS_OF
