"""Incremental secret scanning of all file versions. Each blob is scanned only once per rule."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType

from myolake.llm.corpus import text_or_empty
from myolake.llm.secret_rules import RULES, Rule
from myolake.operators.skew import lookup_join, bloom_filter_rows
from myolake.schemas import INT, LONG, schema
from myolake.session import materialize
from myolake.sources.table import TableSpec
from myolake.sources.warehouse import Warehouse

_FINDING_SCHEMA = schema(rule=LONG, start=INT, end=INT)

# One row per scan of a blob, with the rule versions applied and their findings.
SCANS = TableSpec(
    "secret_scans",
    schema(
        blob=BinaryType(), rules=ArrayType(LONG), findings=ArrayType(_FINDING_SCHEMA)
    ),
    found_by=("blob",),
)


class SecretLedger:
    """Tracks which blobs, identified by SHA-256, have been scanned with each rule version.

    The ledger is stored in `folder`, or in a new folder under `spark.checkpoint.dir`. It records
    the offsets of secrets, never their values. Each scan is committed atomically. Records are
    hash-partitioned by blob, so checking a few new file versions reads only part of the ledger
    rather than the full history.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.scans = Warehouse(spark, folder).table(SCANS)
        self.scans.create()

    def scan(
        self,
        file_versions: DataFrame,
        id_columns: Sequence[str] = ("doc_id",),
        rules: Sequence[Rule] = RULES,
    ) -> DataFrame:
        """Return each row's `id_columns` and the `spans` of the secrets in its `text`.

        `id_columns` might be a repository, a path and a commit. Only (blob, rule version) pairs
        missing from the ledger are scanned. A span has a `kind`, a `start` and an exclusive `end`
        in code points. Spans are sorted by start and then by rule order.

        A null text is treated as empty. Duplicate rows each get the same result, nulls in
        `id_columns` pass through, and other columns are ignored.
        """
        blobs = file_versions.select(struct(*id_columns).alias("row"), text_or_empty())
        blobs = blobs.withColumn("blob", unhex(sha2("text", 256)))
        blob_refs = materialize(blobs.drop("text"))
        pending = materialize(
            _find_pending_scans(blob_refs, self.scans.read_near(blob_refs), rules)
        )
        if not pending.isEmpty():
            self.scans.append(_scan_blobs(blobs, pending, rules))
        joined_df = lookup_join(
            blob_refs,
            _collect_finding_spans(self.scans.read_near(blob_refs), rules),
            ["blob"],
            "left",
        )
        empty_spans = array().cast(joined_df.schema["spans"].dataType)
        return joined_df.select("row.*", coalesce("spans", empty_spans).alias("spans"))


def _find_pending_scans(
    blob_refs: DataFrame, scans: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return each `blob` that needs scanning, with the `rules` not yet applied to it."""
    applied_rules = flatten(collect_list("rules")).alias("done")
    scanned_blobs = scans.groupBy("blob").agg(applied_rules)
    pending_rules = coalesce(array_except(_versions(rules), "done"), _versions(rules))
    scan_status = (
        blob_refs.select("blob").distinct().join(scanned_blobs, "blob", "left")
    )
    return scan_status.select("blob", pending_rules.alias("rules")).filter(
        size("rules") > 0
    )


def _collect_finding_spans(scans: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the `spans` of each `blob` that has findings, limited to the given rule versions."""
    kinds = lit([rule.kind for rule in rules])

    def to_sort_key(finding: Column) -> Column:
        rule_position = (
            array_position(_versions(rules), finding["rule"])
            .cast("int")
            .alias("number")
        )
        return struct(
            finding["start"].alias("start"), rule_position, finding["end"].alias("end")
        )

    def to_span(finding: Column) -> Column:
        kind = element_at(kinds, finding["number"]).alias("kind")
        return struct(
            kind, finding["start"].alias("start"), finding["end"].alias("end")
        )

    sorted_findings = sort_array(
        transform(flatten(collect_list("findings")), to_sort_key)
    )
    spans = transform(
        F.filter(sorted_findings, lambda finding: finding["number"] > 0), to_span
    )
    scans_with_findings = scans.filter(size("findings") > 0)
    return scans_with_findings.groupBy("blob").agg(spans.alias("spans"))


def _scan_blobs(
    blobs: DataFrame, pending: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Scan pending blobs into ledger rows. Each task deduplicates blobs before shuffling text."""

    def apply_rule(rule: Rule) -> Column:
        version = lit(rule.version).cast("long").alias("rule")
        text = when(array_contains("rules", version), col("text")).otherwise("")
        return transform(
            rule.matches(text),
            lambda match: struct(
                version, *(match[field].alias(field) for field in ("start", "end"))
            ),
        )

    row_number = F.row_number().over(Window.partitionBy("blob").orderBy("blob"))
    texts = bloom_filter_rows(
        blobs.select("blob", "text"), pending, ["blob"]
    ).withColumn("copy", row_number)
    pending_texts = texts.filter("copy = 1").join(pending, "blob")
    return pending_texts.select(
        "blob", "rules", concat(*map(apply_rule, rules)).alias("findings")
    )


def _versions(rules: Sequence[Rule]) -> Column:
    return lit([rule.version for rule in rules]).cast(ArrayType(LONG))
