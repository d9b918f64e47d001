"""Parse and validate CSV rows from telemetry files and CRM exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_min,
    coalesce,
    collect_set,
    count,
    count_if,
    length,
    lit,
    sort_array,
    when,
)
from pyspark.sql.types import StructType

from myolake.functions.csv_fields import split_record, unquote
from myolake.functions.numbers import (
    parse_exact_decimal,
    parse_rounded_decimal,
    parse_truncated,
    parse_unsigned,
)
from myolake.functions.text import matches, null_if_empty, strip
from myolake.functions.times import parse_exact_time, parse_loose_time
from myolake.operators.mart import UNPAIRED_USER
from myolake.operators.skew import lookup_join
from myolake.schemas import (
    CUSTOMER,
    CUSTOMER_TEXT_LIMITS,
    DECIMAL,
    LONG,
    SIGNAL,
    TEXT,
    TIME,
)
from myolake.session import materialize

_STRICT_PARSERS = {
    TEXT: null_if_empty,
    LONG: parse_unsigned,
    DECIMAL: parse_exact_decimal,
    TIME: parse_exact_time,
}
_LENIENT_PARSERS = {
    TEXT: null_if_empty,
    LONG: lambda text: parse_truncated(strip(text)),
    DECIMAL: lambda text: parse_rounded_decimal(strip(text)),
    TIME: lambda text: parse_loose_time(strip(text)),
}


def validate_signal_lines(lines: DataFrame) -> DataFrame:
    """Add typed signal columns parsed from `raw_line`, and a `reason` if the line is invalid."""
    typed = _with_fields(lines, "raw_line", SIGNAL).withColumns(
        {
            column.name: _STRICT_PARSERS[column.dataType](_field(column.name))
            for column in SIGNAL
        }
    )

    def is_unparseable(name: str) -> Column:
        return (_field(name) != "") & F.col(name).isNull()

    has_bad_number = (
        is_unparseable("user_id")
        | is_unparseable("signal_frequency")
        | is_unparseable("signal_duration")
        | is_unparseable("signal_amplitude")
    )
    reason = (
        when(~F.col("well_formed"), "bad_shape")
        .when(has_bad_number, "bad_number")
        .when(is_unparseable("signal_time"), "bad_time")
    )
    return typed.select(*lines.columns, *SIGNAL.names, reason.alias("reason"))


def coerce_signal_lines(
    lines: DataFrame, fallback_user: int = UNPAIRED_USER
) -> DataFrame:
    """Replace `raw_line` with leniently parsed signal columns. No line is dropped."""
    passthrough_columns = [name for name in lines.columns if name != "raw_line"]
    coerced_columns = [
        _LENIENT_PARSERS[c.dataType](_field(c.name)).alias(c.name) for c in SIGNAL
    ]
    signals = _with_fields(lines, "raw_line", SIGNAL).select(
        *passthrough_columns, *coerced_columns
    )
    return signals.withColumn("user_id", coalesce("user_id", lit(fallback_user)))


def validate_customer_records(records: DataFrame) -> DataFrame:
    """Parse each non-header record into typed customer columns and list its `broken_rules`.

    An id is a duplicate if another record in any file has the same numeric value. `reason` is the
    first violated rule in alphabetical order.
    """
    fields = _with_fields(
        records.filter(F.col("record_no") != 1), "raw_record", CUSTOMER
    )
    typed = fields.withColumns(
        {
            "id": when(
                matches(_field("id"), "[0-9]{1,18}"), _field("id").try_cast(LONG)
            ),
            "age": parse_rounded_decimal(_field("age")),
            **{name: _field(name) for name in CUSTOMER_TEXT_LIMITS},
        }
    )
    rules = {
        "shape": ~F.col("well_formed"),
        "id_null": F.col("well_formed") & _field("id").isNull(),
        "id_format": _field("id").isNotNull() & F.col("id").isNull(),
        "age_format": _field("age").isNotNull() & F.col("age").isNull(),
        **{
            f"{col}_length": length(col) > limit
            for col, limit in CUSTOMER_TEXT_LIMITS.items()
        },
    }
    violations = array_compact(
        array(*(when(failed, name) for name, failed in rules.items()))
    )
    validated = materialize(
        typed.select(
            "file_name", "record_no", *CUSTOMER.names, violations.alias("broken_rules")
        )
    )

    duplicate_ids = validated.groupBy("id").count().filter(F.col("count") > 1)
    all_violations = when(
        F.col("count").isNotNull(), array_append("broken_rules", "id_repeated")
    ).otherwise(F.col("broken_rules"))
    joined = lookup_join(validated, duplicate_ids, ["id"], "left")
    flagged = joined.withColumn("broken_rules", all_violations)
    return flagged.select(*validated.columns, array_min("broken_rules").alias("reason"))


def summarize_rejected_files(validated: DataFrame) -> DataFrame:
    """Return the invalid row count and distinct reasons for each file with invalid rows."""
    return (
        validated.dropna(subset=["reason"])
        .groupBy("file_name")
        .agg(
            count("*").alias("invalid_rows"),
            array_join(sort_array(collect_set("reason")), ",").alias("reasons"),
        )
    )


def summarize_ingestion(loaded: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Count each file's lines by outcome, using the loaded and quarantined tables."""
    outcomes = loaded.select("file_name", "signal_time").unionByName(
        quarantined.select("file_name", "reason"), allowMissingColumns=True
    )
    reason = F.col("reason")
    return outcomes.groupBy("file_name").agg(
        count("*").alias("line_count"),
        count_if(reason.isNull()).alias("loaded"),
        count_if(reason == "bad_shape").alias("bad_shape"),
        count_if(reason == "bad_number").alias("bad_number"),
        count_if(reason == "bad_time").alias("bad_time"),
        F.max("signal_time").alias("last_signal_time"),
    )


def _with_fields(df: DataFrame, record_col: str, schema: StructType) -> DataFrame:
    """Add `well_formed` and a string column for each schema field, accessed through `_field`."""
    fields = F.col("fields")
    field_columns = {
        f"{name}_field": unquote(fields[i]) for i, name in enumerate(schema.names)
    }
    tokenized = df.withColumn("fields", split_record(F.col(record_col), len(schema)))
    return tokenized.withColumns({"well_formed": fields.isNotNull(), **field_columns})


def _field(name: str) -> Column:
    return F.col(f"{name}_field")
