"""Erasure of deleted customers from the tables downstream of the CRM."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from myolake.operators.dimension import VERSION_ORDER_COLUMNS, get_current_versions
from myolake.operators.skew import lookup_join
from myolake.operators.stored_reports import report_key
from myolake.session import materialize
from myolake.sources.table import Table


class ErasureTarget(NamedTuple):
    """Source rows that may belong to deleted customers, and the target table for retained rows."""

    rows: DataFrame
    target: Table


def get_deleted_customers(versions: DataFrame) -> DataFrame:
    """Return `user_id`, `deleted_at` and the report key of ids whose latest version is a delete."""
    current = get_current_versions(
        versions.select("id", *VERSION_ORDER_COLUMNS, "is_deleted")
    )
    return materialize(
        current.filter(col("is_deleted") == 1).select(
            col("id").alias("user_id"),
            col("updated_at").alias("deleted_at"),
            report_key(col("id")).alias("object_key"),
        )
    )


def erase_customers(
    versions: DataFrame,
    signals: ErasureTarget,
    daily: ErasureTarget,
    objects: ErasureTarget,
) -> DataFrame:
    """Copy the inputs without customers whose latest version is a delete; return an audit summary.

    The inputs are not modified. Each copy is read back and verified before the summary is returned.
    """
    audit = deleted = get_deleted_customers(versions)
    for erasure, key, count_col in (
        (signals, "user_id", "signals_removed"),
        (daily, "user_id", "daily_rows_removed"),
        (objects, "object_key", "reports_removed"),
    ):
        removed_counts = _write_erased_copy(erasure, deleted.select(key), key)
        audit = audit.join(
            removed_counts.withColumnRenamed("count", count_col), key, "left"
        )
    return audit.fillna(0).select(
        "user_id",
        "deleted_at",
        "signals_removed",
        "daily_rows_removed",
        (col("reports_removed") > 0).alias("report_removed"),
    )


def _write_erased_copy(
    erasure: ErasureTarget, deleted: DataFrame, key: str
) -> DataFrame:
    """Write and verify a copy without the deleted keys; return the removed row `count` per key."""
    rows, target = erasure
    target.replace(lookup_join(rows, deleted, [key], "anti"))

    def count_by_key(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(key)
            .count()
            .join(deleted.withColumn("gone", lit(True)), key, "left")
        )

    source_counts = materialize(count_by_key(rows))
    expected = source_counts.filter(col("gone").isNull()).agg(F.sum("count")).first()[0]
    actual, num_unerased = (
        count_by_key(target.read()).agg(F.sum("count"), count("gone")).first()
    )
    if num_unerased or actual != expected:
        raise RuntimeError(
            f"{target.path} should hold {expected or 0} rows but holds {actual or 0}, "
            f"with data of {num_unerased} erased customers."
        )
    return source_counts.filter("gone").drop("gone")
