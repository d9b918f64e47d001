"""Tests that all report jobs share one bucket. Customers and their reports are synthetic."""

import json
from pathlib import Path

import pytest

from myolake import tables
from myolake.plans import bucket, bucket_sql, customers
from myolake.schemas import USER_REPORT
from myolake.sources.table import KeyedTable
from tests.support import (
    assert_matches_sql,
    parse_utc,
    day,
    collect_sorted_rows,
    version,
    write_tables,
)

REPORT_REQUEST_TABLES = {
    "report_requests": [
        (user_id, parse_utc("2024-01-30"), "generate", user_id) for user_id in (1, 2)
    ],
    "daily_reports": [day(1)],
    "customer_versions": [version(1, 1, name="Ann")],
}


def read_report_bodies(warehouse) -> dict[str, str]:
    return {
        path.name: path.read_text()
        for path in Path(warehouse.path("reports")).iterdir()
    }


def test_report_lifecycle_from_publish_to_erasure(spark, tmp_path, warehouse):
    def run(job, *columns):
        return collect_sorted_rows(
            job(spark, str(tmp_path), output_dir=warehouse.root), "user_id", *columns
        )

    data_dir = write_tables(tmp_path, **REPORT_REQUEST_TABLES)
    assert run(bucket.publish_reports, "status") == [(1, "published"), (2, "no_data")]
    assert (run(bucket.list_published_reports), run(bucket.unpublished_users)) == (
        [(1,)],
        [(2,)],
    )
    assert collect_sorted_rows(
        bucket.unpublished_users(spark, data_dir), "user_id"
    ) == [(1,), (2,)]

    write_tables(
        tmp_path,
        **REPORT_REQUEST_TABLES | {"customer_versions": [version(1, 2, deleted=1)]},
    )
    assert run(customers.erase_deleted_customers, "report_removed") == [(1, True)]
    assert run(bucket.list_published_reports) == []
    assert read_report_bodies(warehouse) == {"report_1.json": ""}


def test_rerun_picks_up_new_or_updated_input_objects(spark, tmp_path, warehouse):
    def get_served_usernames(*objects):
        requests = [
            (user_id, parse_utc("2024-01-30"), "view", user_id) for user_id in (1, 2)
        ]
        write_tables(
            tmp_path,
            **REPORT_REQUEST_TABLES | {"report_requests": requests},
            stored_reports=objects,
        )
        reports = bucket.serve_user_reports(
            spark, str(tmp_path), output_dir=warehouse.root
        )
        return [name for _, name in collect_sorted_rows(reports, "user_id", "username")]

    def make_report(user_id: int, stored_at: str, name: str):
        return (
            f"report_{user_id}.json",
            parse_utc(stored_at),
            json.dumps({"username": name}),
        )

    assert get_served_usernames() == ["Ann", ""]
    assert get_served_usernames(
        make_report(1, "2024-01-01", "old"), make_report(2, "2024-01-01", "Bo")
    ) == ["Ann", "Bo"]
    assert get_served_usernames(
        make_report(1, "2024-02-02", "new"), make_report(2, "2024-01-01", "Cy")
    ) == ["new", "Cy"]


@pytest.mark.parametrize("failing_commit", [1, 2, 3])
def test_interrupted_maintenance_completes_on_rerun(
    spark, awkward_dir, warehouse, monkeypatch, failing_commit
):
    original_upsert = KeyedTable._upsert

    def crash_before_commit(table, head, *args):
        if head.number == failing_commit:
            raise RuntimeError("crash after the files are written")
        original_upsert(table, head, *args)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="crash"):
        patch.setattr(KeyedTable, "_upsert", crash_before_commit)
        bucket.report_bucket_upkeep(spark, awkward_dir, output_dir=warehouse.root)
    result = bucket.report_bucket_upkeep(spark, awkward_dir, output_dir=warehouse.root)

    assert_matches_sql(result, bucket_sql.BUCKET_AFTER_MAINTENANCE, awkward_dir)
    written_keys = collect_sorted_rows(
        result.filter("username IS NOT NULL"), "object_key"
    )
    fields_by_key = {
        (name,): list(json.loads(body))
        for name, body in read_report_bodies(warehouse).items()
    }
    assert fields_by_key == dict.fromkeys(written_keys, USER_REPORT.names)


def test_maintenance_registers_external_files_and_updates_listings(
    spark, tmp_path, warehouse
):
    def run_maintenance():
        result = bucket.report_bucket_upkeep(
            spark, str(tmp_path), output_dir=warehouse.root
        )
        listings = (tables.PUBLISHED_REPORTS, tables.UNPUBLISHED_USERS)
        users = [
            collect_sorted_rows(warehouse.table(spec).read(), "user_id")
            for spec in listings
        ]
        return dict(collect_sorted_rows(result, "object_key", "last_action")), *users

    write_tables(tmp_path, **REPORT_REQUEST_TABLES)
    for _ in range(2):
        assert run_maintenance() == ({"report_1.json": "published"}, [(1,)], [(2,)])
    file_names = ["report_1.json", "report_2.json", "notes (1).txt"]
    for name in file_names:
        Path(warehouse.path("reports"), name).write_text("{}")
    assert run_maintenance() == (dict.fromkeys(file_names, "kept"), [(1,), (2,)], [])
