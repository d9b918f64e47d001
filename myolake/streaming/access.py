"""Streaming audit that matches report requests to sign-ins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, date_add, explode
from pyspark.sql.streaming import StreamingQuery

from myolake.functions.times import utc_date
from myolake.operators.access import audit_requests, linked_sign_ins
from myolake.operators.stored_reports import READ_REQUEST_KINDS
from myolake.session import materialize
from myolake.sources.table import KeyedTable, Progress, Table
from myolake.streaming.runner import StreamRunner

_REQUEST_COLUMNS = ("request_id", "user_id", "requested_at")


def maintain_request_audit(
    requests: DataFrame,
    logins: DataFrame,
    sign_ins: Table,
    audit: KeyedTable,
    runner: StreamRunner,
) -> StreamingQuery:
    """Maintain an audit result for each report request, even if its sign-in arrives later.

    Each batch audits its new requests and re-audits stored ones that its sign-ins may cover. A
    session lasts a day, so only those users' rows for the same and the adjacent day are read.
    """
    read_requests = requests.filter(
        col("request_kind").isin(*READ_REQUEST_KINDS)
    ).select(*_REQUEST_COLUMNS)
    events = read_requests.unionByName(
        linked_sign_ins(logins), allowMissingColumns=True
    )

    def merge_batch(batch: DataFrame, progress: Progress) -> None:
        batch = materialize(batch)
        new_sign_ins = batch.filter("login_id IS NOT NULL")
        sign_ins.append(new_sign_ins, progress)
        to_reaudit = audit.lookup(
            new_sign_ins.select("user_id", _explode_day_with_offset(1)),
            by=["day", "user_id"],
        )
        new_requests = batch.filter("request_id IS NOT NULL").select(
            *_REQUEST_COLUMNS, "day"
        )
        to_audit = materialize(
            new_requests.union(to_reaudit.select(new_requests.columns)).distinct()
        )
        candidate_sign_ins = sign_ins.read_near(
            to_audit.select("user_id", _explode_day_with_offset(-1))
        )
        audit.upsert(audit_requests(to_audit, candidate_sign_ins), progress)

    sign_ins.create()
    audit.create()
    day = utc_date(coalesce("requested_at", "seen_at"))
    return runner.for_each_batch(events.withColumn("day", day), merge_batch)


def _explode_day_with_offset(offset_days: int) -> Column:
    return explode(array("day", date_add("day", offset_days))).alias("day")
