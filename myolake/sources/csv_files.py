"""CSV I/O: raw ingestion of landed telemetry and CRM exports, and hand-offs between jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    lit,
    regexp_replace,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from myolake.operators.ordering import with_running_aggregates
from myolake.session import materialize
from myolake.sources.filesystem import Folder, create_file_stream_reader

_HANDOFF_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Patterns for the contents of a quoted field, and for a line that ends inside one. A quote only
# opens a quoted field if it is the field's first character.
_QUOTED = r'(?:[^"]++|"")*+'
_ENDS_IN_QUOTES = rf'\A(?:(?:"{_QUOTED}"|(?!"))[^,]*+,)*+"{_QUOTED}\z'


def read_signal_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each `raw_line` in `folder` with its full path as `file_name`. Large files are split."""
    return _select_lines_with_path(spark.read.text(folder))


def stream_signal_lines(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the same rows as `read_signal_lines`, picking up files as they land."""
    return _select_lines_with_path(
        create_file_stream_reader(spark, files_per_batch).text(folder)
    )


def read_customer_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CRM exports in `folder` as `file_name`, `record_no` and `raw_record`.

    Quoted fields may span any number of lines, and large files remain splittable. A record only
    continues on the next line if a quote opens a field and the next unescaped quote closes it.
    A stray quote therefore corrupts only its own line, and later records keep their numbers.
    """
    lines = spark.read.text(folder, lineSep="\n").selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS position",
        "value",
    )
    order_cols = ("file_name", "block", "position")
    record_key = ("file_name", "record_no")
    numbered = with_running_aggregates(
        _with_record_start_flag(materialize(lines)),
        *order_cols,
        record_no=("sum", "opens"),
    )
    text = array_join(
        sort_array(collect_list(struct(*order_cols, "value")))["value"], "\n"
    )
    return numbered.groupBy(*record_key).agg(
        regexp_replace(text, r"\r\z", "").alias("raw_record")
    )


def relativize_file_names(df: DataFrame, folder: str) -> DataFrame:
    """Make each `file_name` relative to `folder`, leaving paths outside it unchanged."""
    base_path = Folder(df.sparkSession, folder).uri().partition(":")[2].strip("/")
    prefix = rf"\A[^:]*:/*\Q{base_path}\E/"
    return df.withColumn("file_name", regexp_replace("file_name", prefix, ""))


def write_handoff(df: DataFrame, folder: str) -> None:
    """Write `df` to a new directory as UTF-8 CSV with a header and whole-second UTC timestamps."""
    df.write.options(**_HANDOFF_CSV_OPTIONS, quoteAll=True).csv(folder)


def read_handoff(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of `write_handoff`. Empty strings become null; other values are unchanged.

    Fails if the hand-off is missing, incomplete, malformed or does not match `schema`.
    """
    if not Folder(spark, folder).has("_SUCCESS"):
        raise FileNotFoundError(f"There is no finished hand-off at {folder}.")
    strict_options = {"multiLine": True, "mode": "FAILFAST", "enforceSchema": False}
    return (
        spark.read.schema(schema)
        .options(**_HANDOFF_CSV_OPTIONS, **strict_options)
        .csv(folder)
    )


def _select_lines_with_path(df: DataFrame) -> DataFrame:
    return df.selectExpr("_metadata.file_path AS file_name", "value AS raw_line")


def _with_record_start_flag(lines: DataFrame) -> DataFrame:
    """Add an `opens` column that is 1 on the first line of each record and 0 otherwise.

    Each line starts inside or outside a quoted field, and either preserves that state, toggles it,
    or resets it to a fixed value. The state after a line can therefore be derived from the most
    recent reset and the number of toggles since.
    """
    value = col("value")
    order_cols = ("block", "position")
    has_unescaped_quote = ~value.rlike(rf"\A{_QUOTED}\z")
    closes_field = value.rlike(rf'\A{_QUOTED}"(?:,|\r?\z)').alias("closes")
    with_reverse_keys = lines.withColumns(
        {"back_block": -col("block"), "back": -col("position")}
    )
    quote = when(has_unescaped_quote, struct("back_block", "back", closes_field))
    quotes = with_reverse_keys.withColumn("quote", quote)
    reverse_order = ("file_name", "back_block", "back")
    with_next_quote = with_running_aggregates(
        quotes, *reverse_order, own=False, next=("max", "quote")
    )

    def ends_in_quotes(prefix: str) -> Column:
        return concat(lit(prefix), value).rlike(_ENDS_IN_QUOTES) & expr(
            "next.closes <=> true"
        )

    end_states = (
        ends_in_quotes("").alias("from_outside"),
        ends_in_quotes('"').alias("from_inside"),
    )
    toggle = expr("int(from_outside AND NOT from_inside) AS flip")
    transitions = materialize(
        with_next_quote.select(*lines.columns, *end_states, toggle)
    )
    toggle_counts = with_running_aggregates(
        transitions, "file_name", *order_cols, own=False, flips=("sum", "flip")
    )
    parity_offset = expr("int(from_outside) + flips AS base")
    reset = when(
        col("from_outside") == col("from_inside"), struct(*order_cols, parity_offset)
    )
    resets = materialize(toggle_counts.withColumn("reset", reset))
    states = with_running_aggregates(
        resets, "file_name", *order_cols, own=False, last=("max", "reset")
    )
    record_start_expr = "1 - (flips + coalesce(last.base, 0)) % 2 AS opens"
    return materialize(states.selectExpr(*lines.columns, record_start_expr))
