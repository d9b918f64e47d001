"""Batch ingestion of landed files and daily deliveries."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod

from myolake.operators.csv_rows import (
    validate_customer_records,
    validate_signal_lines,
    summarize_rejected_files,
)
from myolake.operators.skew import lookup_join
from myolake.session import materialize
from myolake.sources.ledger import FileLedger
from myolake.sources.table import Progress, Table

log = logging.getLogger(__name__)


def load_signal_files(
    lines: DataFrame, signals: Table, rejected: Table, batches: int = 1
) -> None:
    """Append telemetry files whose lines are all valid, and record the others in `rejected`.

    Previously loaded files are skipped and rejected files are retried. Files are hash-partitioned
    into `batches` that are committed separately, so a failure loses only one batch's work.

    If a loaded file's line count has since changed, its loaded rows are retained. The file is
    recorded as `changed_after_load`, with the difference in line count.
    """
    ledger = FileLedger(signals)
    validated = validate_signal_lines(ledger.new_files(lines))
    _load_valid_files(
        validated, ledger.changed_files(lines), signals, rejected, batches
    )


def load_customer_files(records: DataFrame, customers: Table, rejected: Table) -> None:
    """Append CRM exports whose records are all valid, and record the others in `rejected`.

    Previously loaded files are skipped, and a new file is rejected if it repeats one of their ids.
    A loaded file whose record count has since changed is recorded as `changed_after_load`.
    """
    ledger = FileLedger(customers)
    validated = validate_customer_records(ledger.new_files(records))
    if customers.exists():
        existing_ids = customers.read().select("id", lit("id_repeated").alias("clash"))
        validated = lookup_join(validated, existing_ids, ["id"], "left")
        validated = validated.withColumn("reason", coalesce("reason", "clash"))
    changed = ledger.changed_files(records.filter(col("record_no") != 1))
    _load_valid_files(validated, changed, customers, rejected)


def append_daily_rows(
    rows: DataFrame, daily: Table, as_of: datetime, progress: Progress | None = None
) -> None:
    """Append a delivery of daily rows, using `as_of` if there is no `created_at` column.

    Rows are not merged. Pass a `progress` that identifies the delivery to make retries idempotent.
    """
    daily.create()
    if "created_at" not in rows.columns:
        rows = rows.withColumn("created_at", lit(as_of))
    daily.append(rows, progress)


def _load_valid_files(
    validated: DataFrame,
    changed: DataFrame | None,
    target: Table,
    rejected: Table,
    batches: int = 1,
) -> None:
    """Materialize all validation results, then atomically commit each file with no `reason`."""
    target.create()
    validated = materialize(validated.select(*target.spec.schema.names, "reason"))
    rejections = summarize_rejected_files(validated)
    if changed is not None:
        rejections = rejections.union(
            changed.withColumn("reasons", lit("changed_after_load"))
        )
    rejected.replace(rejections)
    accepted = lookup_join(validated, rejected.read(), ["file_name"], "anti")
    for batch in range(batches):
        target.append(accepted.filter(pmod(F.hash("file_name"), lit(batches)) == batch))
    log.info("Loaded %s; refused files are listed in %s", target.path, rejected.path)
