"""Jobs for sign-ins and report access."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size

from myolake import tables
from myolake.operators.access import (
    find_link_conflicts,
    parse_principals,
    reports_by_login,
)
from myolake.operators.reports import REPORT_METRICS
from myolake.plans import DEFAULT_AS_OF
from myolake.sources.inbox import poll_inboxes
from myolake.sources.inputs import read_table
from myolake.sources.warehouse import Warehouse
from myolake.streaming.access import maintain_request_audit
from myolake.streaming.runner import StreamRunner, await_completion


def normalize_principals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the claims from both identity providers into typed principals."""
    return parse_principals(read_table(spark, data_dir, "identity_claims")).select(
        "login_id",
        "principal_id",
        "username",
        "email",
        array_join("roles", ",").alias("roles"),
        array_size("roles").alias("role_count"),
        "user_id",
        "crm_user_id",
    )


def entitled_reports(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return only the linked customer's report for each sign-in."""
    return reports_by_login(
        parse_principals(read_table(spark, data_dir, "identity_claims")),
        read_table(spark, data_dir, "customer_versions"),
        read_table(spark, data_dir, "daily_reports"),
        as_of,
    ).select("login_id", "user_id", "username", "email", *REPORT_METRICS, "has_data")


def account_link_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts linked to multiple customers, and customers linked to multiple accounts."""
    return find_link_conflicts(
        parse_principals(read_table(spark, data_dir, "identity_claims"))
    )


def request_sign_in_audit_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Join report requests to the customer's sign-ins in the prior 24 hours; flag any unmatched."""
    warehouse = Warehouse(spark, output_dir)
    sign_ins_table = warehouse.table(tables.SIGN_INS)
    audit_table = warehouse.table(tables.REQUEST_AUDIT)
    request_inbox = warehouse.inbox("audited_requests", data_dir, "report_requests")
    login_inbox = warehouse.inbox("audited_logins", data_dir, "identity_claims")
    runner = StreamRunner(warehouse.checkpoint("request_audit"))
    for batches in poll_inboxes(request_inbox, login_inbox, every=every):
        streams = (batch.stream() for batch in batches)
        await_completion(
            maintain_request_audit(*streams, sign_ins_table, audit_table, runner)
        )
    return audit_table.read().drop("day")
