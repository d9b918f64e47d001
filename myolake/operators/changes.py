"""Parse the CRM's change data capture (CDC) feed from envelopes and from the customer topic.

Malformed records are not dropped: an invalid row gets a `reason`, so that the jobs can
quarantine it. All operators here also support streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get_json_object,
    lit,
    map_filter,
    posexplode,
    regexp_replace,
    split,
    struct,
    substr,
    to_json,
    try_parse_json,
    when,
)

from myolake.functions.evaluation import pushdown_barrier
from myolake.functions.json_values import (
    as_decimal,
    as_integer,
    as_object,
    as_text,
    escape_numbers,
    has_value,
    parse_object,
    unescape_numbers,
)
from myolake.functions.times import truncate_to_seconds
from myolake.schemas import (
    BOOLEAN,
    CUSTOMER,
    CUSTOMER_TEXT_LIMITS,
    CUSTOMER_VERSION,
    INT,
    LONG,
    TEXT,
    schema,
)

# CDC source tables. Their topics are named <prefix>.<schema>.<table>.
TOPIC_PREFIX = "dbz"
CAPTURED_SCHEMA = "public"
CAPTURED_TABLES = ("customers", "orders")
CUSTOMER_TOPIC = f"{TOPIC_PREFIX}.{CAPTURED_SCHEMA}.customers"

# Create, snapshot read, update and delete.
ROW_OPERATIONS = ("c", "r", "u", "d")

ROUTED_CHANGE_SCHEMA = schema(
    envelope_id=LONG,
    topic=TEXT,
    op=TEXT,
    seq=LONG,
    row_id=LONG,
    deleted=BOOLEAN,
    message=TEXT,
)

_ENVELOPE_KEYS = ("before", "after", "source", "op")
_SOURCE_KEYS = ("schema", "table", "lsn")
_MARKER_KEYS = ("op", "seq", "__deleted")


def route_envelopes(
    envelopes: DataFrame,
    tables: Sequence[str] = CAPTURED_TABLES,
    prefix: str = TOPIC_PREFIX,
) -> DataFrame:
    """Flatten each row change of `tables` into a `message` and assign its `topic`.

    An envelope that is not a JSON object is routed unchanged to `dead_letter_topic(prefix)`.
    """
    parsed = parse_envelopes(envelopes, tables, ["id", *_MARKER_KEYS])
    is_readable = col("readable")
    topic = concat(lit(f"{prefix}.{CAPTURED_SCHEMA}."), "table")
    return parsed.filter(~is_readable | col("row").isNotNull()).select(
        "envelope_id",
        when(is_readable, topic).otherwise(dead_letter_topic(prefix)).alias("topic"),
        "op",
        "seq",
        as_integer(col("row")["id"]).alias("row_id"),
        "deleted",
        when(is_readable, _build_flat_message())
        .otherwise(col("envelope"))
        .alias("message"),
    )


def dead_letter_topic(prefix: str = TOPIC_PREFIX) -> str:
    """Return the name of the dead-letter topic for unparseable envelopes."""
    return f"{prefix}.quarantine"


def versions_from_envelopes(envelopes: DataFrame) -> DataFrame:
    """Return a version or rejection `reason` for each customer change or unparseable envelope."""
    changes = parse_envelopes(envelopes, ["customers"], CUSTOMER.names).select(
        col("envelope_id").alias("message_id"),
        lit(1).alias("line_no"),
        col("captured_at").alias("arrived_at"),
        col("envelope").alias("raw_text"),
        "readable",
        "row",
        "seq",
        "deleted",
    )
    return _parse_customer_versions(changes)


def versions_from_messages(messages: DataFrame) -> DataFrame:
    """Return a customer version or rejection `reason` for each non-blank payload line."""
    lines = messages.select(
        "message_id",
        "arrived_at",
        posexplode(split("payload", "\n")).alias("index", "raw_text"),
    )
    row = col("row")
    changes = (
        lines.filter(col("raw_text").rlike(r"\S"))
        .withColumn(
            "row", parse_object(col("raw_text"), [*CUSTOMER.names, *_MARKER_KEYS])
        )
        .withColumns(
            {
                "line_no": col("index") + 1,
                "readable": row.isNotNull(),
                "seq": as_integer(row["seq"]),
                "deleted": (as_text(row["op"]) == "d")
                | (as_text(row["__deleted"]) == "true"),
            }
        )
    )
    return _parse_customer_versions(changes)


def parse_envelopes(
    envelopes: DataFrame, tables: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Parse the changes of `tables`, extracting `keys` into `row`. Keep unparseable envelopes.

    Null envelopes are tombstones used only for topic compaction, and are dropped.
    """
    body, source = col("body"), col("source")
    is_delete = as_text(body["op"]) == "d"
    row_image = when(is_delete, body["before"]).otherwise(body["after"])
    parsed = (
        envelopes.dropna(subset=["envelope"])
        .withColumn("body", parse_object(col("envelope"), _ENVELOPE_KEYS))
        .withColumn("source", pushdown_barrier(as_object(body["source"], _SOURCE_KEYS)))
        .withColumns(
            {
                "readable": body.isNotNull(),
                "schema": as_text(source["schema"]),
                "table": as_text(source["table"]),
                "seq": as_integer(source["lsn"]),
                "op": as_text(body["op"]),
                "deleted": is_delete,
                "image": row_image,
                "row": as_object(row_image, keys),
            }
        )
    )
    is_captured = (
        (col("schema") == CAPTURED_SCHEMA)
        & col("table").isin(*tables)
        & col("op").isin(*ROW_OPERATIONS)
    )
    return parsed.filter(~col("readable") | is_captured)


def _build_flat_message() -> Column:
    """Append the CDC metadata fields to the row's JSON, replacing any keys of the same name."""
    escaped_envelope = escape_numbers(col("envelope"))
    before, after = (
        get_json_object(escaped_envelope, path) for path in ("$.before", "$.after")
    )
    row_json = when(col("deleted"), before).otherwise(after)
    entries = coalesce(try_parse_json(row_json), "image").try_cast(
        "map<string,variant>"
    )
    filtered_json = to_json(
        map_filter(entries, lambda key, _: ~key.isin(*_MARKER_KEYS))
    )
    has_key_conflict = coalesce(*(col("row")[key] for key in _MARKER_KEYS)).isNotNull()
    fields_json = unescape_numbers(
        coalesce(when(~has_key_conflict, row_json), filtered_json)
    )
    metadata_json = to_json(
        struct("op", "seq", col("deleted").cast("string").alias("__deleted")),
        {"ignoreNullFields": "false"},
    )
    json_prefix = regexp_replace(
        regexp_replace(fields_json, r"\}\z", ","), r"\A\{,\z", "{"
    )
    return concat(json_prefix, substr(metadata_json, lit(2)))


def _parse_customer_versions(changes: DataFrame) -> DataFrame:
    row = col("row")
    typed = changes.withColumns(
        {
            "id": as_integer(row["id"]),
            "age": as_decimal(row["age"]),
            **{name: as_text(row[name]) for name in CUSTOMER_TEXT_LIMITS},
            "is_deleted": coalesce("deleted", lit(False)).cast(INT),
            "updated_at": truncate_to_seconds("arrived_at"),
        }
    )
    reason = (
        when(~col("readable"), "not_a_json_object")
        .when(row.isNull(), "no_row")
        .when(col("id").isNull(), "bad_id")
        .when(col("seq").isNull(), "bad_seq")
        .when(has_value(row["age"]) & col("age").isNull(), "bad_age")
    )
    return typed.select(
        "message_id",
        "line_no",
        *CUSTOMER_VERSION.names,
        "raw_text",
        reason.alias("reason"),
    )
